"""Repair of topic messages that were rejected for a misprint only.

A card id may carry the prefix ``card-``, and an amount may part its thousands
by commas.  Where mending one or both makes the message valid, it is mended;
all its other fields stay, also those that this library does not know.  Every
value of a message is text or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import amount_text, integer_text

GROUPED_AMOUNT = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]{1,2})?\z"


def repaired_messages(classified: DataFrame) -> DataFrame:
    """``topic_offset``, ``card_id``, ``amount`` and the mended ``value`` of the
    messages (``classify(feed)``) that a repair makes valid."""
    fields = F.from_json("value", "map<string,string>")
    card_text, amount = F.trim("_msg.card_id"), F.trim("_msg.amount")
    mended = {
        "card_id": F.regexp_replace(card_text, "^card-", ""),
        "amount": F.when(amount.rlike(GROUPED_AMOUNT), F.replace(amount, F.lit(","), F.lit(""))).otherwise(amount),
    }
    value = F.transform_values(
        fields, lambda name, old: F.when(name == "card_id", F.col("_card")).when(name == "amount", F.col("_amount")).otherwise(old)
    )
    return (
        classified.where("reason IS NOT NULL AND is_object")
        .withColumns({"_card": mended["card_id"], "_amount": mended["amount"]})
        .select(
            "topic_offset",
            integer_text(F.col("_card")).alias("card_id"),
            amount_text(F.col("_amount")).alias("amount"),
            F.to_json(value, {"ignoreNullFields": "false"}).alias("value"),
        )
        .where("card_id IS NOT NULL AND amount IS NOT NULL")
    )
