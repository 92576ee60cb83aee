"""Column expressions.  Everything here is a native Spark ``Column`` so it
stays inside whole-stage code generation; nothing runs in Python."""
