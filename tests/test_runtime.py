import os
import subprocess
import sys
import tempfile

# A fresh Python process started outside the repository: its Python workers
# do not see the repository on their path, so the Arrow stage only works if
# the package was shipped to them.
SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
from cardledger.operators.sketches import heavy_hitters
df = spark.createDataFrame([(1,)] * 60 + [(2,)] * 30 + [(k,) for k in range(3, 13)], "card_id long")
got = {{r.key: r.est for r in heavy_hitters(df, "card_id", 0.2, 0.01).collect()}}
spark.stop()
print("RESULT", sorted(got))
"""


def test_python_stages_run_outside_the_repository():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    outside = tempfile.mkdtemp(prefix="cardledger-cwd-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=repo)],
        cwd=outside,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert "RESULT [1, 2]" in done.stdout, done.stderr[-3000:]
