"""aevigil: drug-safety (pharmacovigilance) summaries on Apache Spark.

The package turns a table or a stream of adverse-event reports into seven
keyed summary tables (report volumes, severe cases, event frequency and
seriousness, monthly trends, drug risk scores and hospitalization signals),
keeps them current with Structured Streaming, applies validated manual
corrections in bulk and serves ranked views as DataFrames.

Every public function takes and returns DataFrames; nothing runs at import
and the caller owns the SparkSession.
"""

__all__ = ["schema"]
