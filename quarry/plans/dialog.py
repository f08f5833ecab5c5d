"""Chat logs assembled into one ordered transcript per conversation, with
structural checks flagged (never used to drop a conversation).

A conversation's turns are its output row, so collecting them per conv_id is
bounded by the transcript itself; duplicates are resolved with a keyed
aggregation before the collect, and ordering is an ``array_sort`` inside the
row instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import Tables

CHAT_ROLES = ["system", "user", "assistant", "tool"]
# Role sequence accepted by conversation_assemble: optional system, then user/assistant alternating.
ROLE_ORDER_RE = r"^(system\x01)?user(\x01assistant\x01user)*(\x01assistant)?\z"


def transcripts(turns: DataFrame) -> DataFrame:
    """One row per conversation with at least one kept turn, ordered by turn_index."""
    t = (turns.select("conv_id", "turn_index", F.lower(F.trim("role")).alias("role"), F.trim("text").alias("text"),
                      "sent_at")
         .where(F.col("role").isin(*CHAT_ROLES)))
    # Latest sent_at wins a repeated turn, then the greater text, then the greater role.
    kept = (t.groupBy("conv_id", "turn_index").agg(F.max(F.struct("sent_at", "text", "role")).alias("w"))
            .select("conv_id", F.struct("turn_index", "w.role", "w.text").alias("turn")))
    g = kept.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    n = F.size("turns")
    idx = F.transform("turns", lambda x: x["turn_index"])
    repeated = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda i: (n > 1) & (F.element_at("turns", i)["role"] == F.element_at("turns", i + 1)["role"]))
    return g.select(
        "conv_id", n.cast("int").alias("n_turns"), "turns",
        (F.array_max(idx) - F.array_min(idx) + 1 != n).alias("has_gap"),
        repeated.alias("repeated_role"),
        (F.element_at("turns", -1)["role"] == "user").alias("ends_with_user"),
        F.size(F.filter("turns", lambda x: F.coalesce(x["text"] == "", F.lit(True)))).cast("int").alias("n_empty"))


def write_transcripts(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def dialog_transcripts_build(spark: SparkSession, base_dir: str) -> DataFrame:
    path = scratch_path(spark, "dialog_transcripts")
    write_transcripts(transcripts(Tables(spark, base_dir).chat_turns), path)
    return spark.read.parquet(path)


DIALOG_TRANSCRIPTS_BUILD_SQL = """
WITH t AS (
  SELECT conv_id, turn_index, lower(trim(role)) AS role, trim(text) AS text, sent_at FROM chat_turns
  WHERE lower(trim(role)) IN ('system', 'user', 'assistant', 'tool')),
k AS (
  SELECT conv_id, turn_index, arg_max(role, (sent_at, text, role)) AS role, arg_max(text, (sent_at, text, role)) AS text
  FROM (SELECT DISTINCT * FROM t) GROUP BY conv_id, turn_index),
o AS (
  SELECT *, lag(role) OVER (PARTITION BY conv_id ORDER BY turn_index) AS prev_role,
         row_number() OVER (PARTITION BY conv_id ORDER BY turn_index DESC) AS rn_desc FROM k)
SELECT conv_id, CAST(count(*) AS INTEGER) AS n_turns,
       list({'turn_index': turn_index, 'role': role, 'text': text} ORDER BY turn_index) AS turns,
       max(turn_index) - min(turn_index) + 1 <> count(*) AS has_gap,
       coalesce(bool_or(prev_role = role), false) AS repeated_role,
       bool_or(rn_desc = 1 AND role = 'user') AS ends_with_user,
       CAST(count(*) FILTER (WHERE text IS NULL OR text = '') AS INTEGER) AS n_empty
FROM o GROUP BY conv_id
"""


def assemble(conversations: DataFrame) -> DataFrame:
    """Ordered transcripts with a strict role-order check."""
    rows = conversations.where(F.col("turn").isNotNull()).select("conv_id", "turn", "role", "text").distinct()
    g = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("transcript"),
        (F.count_distinct("turn") == F.count(F.lit(1))).alias("unique_turns"))
    roles = F.array_join(F.transform("transcript", lambda x: F.coalesce(x["role"], F.lit("\x00"))), "\x01")
    return g.select(
        "conv_id", F.size("transcript").cast("int").alias("n_turns"), "transcript",
        (F.col("unique_turns") & roles.rlike(ROLE_ORDER_RE)).alias("roles_ok"),
        F.coalesce(F.element_at("transcript", -1)["role"] == "assistant", F.lit(False)).alias("ends_with_assistant"))


def conversation_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    return assemble(Tables(spark, base_dir).conversations)


CONVERSATION_ASSEMBLE_SQL = r"""
WITH r AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations WHERE turn IS NOT NULL),
g AS (
  SELECT conv_id,
         list({'turn': turn, 'role': role, 'text': text} ORDER BY turn, role NULLS FIRST, text NULLS FIRST)
           AS transcript,
         string_agg(coalesce(role, chr(0)), chr(1) ORDER BY turn, role NULLS FIRST, text NULLS FIRST) AS roles,
         count(DISTINCT turn) = count(*) AS unique_turns
  FROM r GROUP BY conv_id)
SELECT conv_id, CAST(len(transcript) AS INTEGER) AS n_turns, transcript,
       unique_turns AND regexp_full_match(roles, '(system\x01)?user(\x01assistant\x01user)*(\x01assistant)?')
         AS roles_ok,
       coalesce(transcript[len(transcript)].role = 'assistant', false) AS ends_with_assistant
FROM g
"""
