"""Code generation workaround that keeps expressions over many features fast."""

from pyspark.sql import Column
from pyspark.sql.functions import array, forall, lit, when


def without_whole_stage_codegen(expr: Column) -> Column:
    """Return an equivalent expression that excludes its projection from whole-stage codegen.

    Whole-stage codegen puts an entire projection into one method, and the JVM does not JIT-compile
    methods over 8,000 bytes. Around twenty features reach that limit and then run about ten times
    slower. A higher-order function anywhere in the projection makes Spark compile it separately as
    many small methods, which benchmarks as fast as the fused version at any width.
    """
    always_true = forall(array(lit(True)), lambda x: x)
    return when(always_true, expr)
