"""As-of lookups ("latest row at or before", "earliest row at or after") per key.

Both are expressed as a running ``max`` of a struct over the union of probe
rows and candidate rows, computed with :func:`quarry.operators.scan.running_scan`,
so no key's whole timeline ever sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.scan import HOUR_US, running_scan


def asof_lookup(probes: DataFrame, candidates: DataFrame, by: list[str], probe_time: Column,
                cand_time: Column, cand_rank: list[Column], payload: dict[str, Column],
                direction: str = "backward", bucket_us: int = HOUR_US,
                out: str = "match") -> DataFrame:
    """Attach to every probe row a struct ``out`` with ``payload`` fields of the matching candidate.

    backward: the candidate with the greatest time <= probe time; among equal times
              the greatest ``cand_rank`` wins.
    forward:  the candidate with the smallest time >= probe time; among equal times
              the smallest ``cand_rank`` wins (ranks must be numeric).
    The struct is null when nothing matches. Probe columns pass through unchanged.
    """
    sign = 1 if direction == "backward" else -1
    pt = F.unix_micros(probe_time) * sign
    ct = F.unix_micros(cand_time) * sign
    ranks = [r * sign for r in cand_rank] if sign < 0 else list(cand_rank)
    fields = [ct.alias("_k")] + [r.alias(f"_r{i}") for i, r in enumerate(ranks)] + \
             [v.alias(k) for k, v in payload.items()]
    cand = candidates.select(*[F.col(b) for b in by], ct.alias("_t"), F.lit(0).alias("_kind"),
                             F.struct(*fields).alias("_v"))
    probe_cols = [c for c in probes.columns if c not in by]
    pr = probes.select(*[F.col(b) for b in by], *[F.col(c) for c in probe_cols],
                       pt.alias("_t"), F.lit(1).alias("_kind"))
    u = pr.unionByName(cand, allowMissingColumns=True)
    scanned = running_scan(u, by, F.col("_t"), [F.col("_t"), F.col("_kind")],
                           {"_m": (F.col("_v"), "max")}, inclusive=True, bucket_us=bucket_us)
    match = F.when(F.col("_m").isNotNull(),
                   F.struct(*[F.col(f"_m.{k}").alias(k) for k in payload]))
    return (scanned.where(F.col("_kind") == 1)
            .select(*by, *probe_cols, match.alias(out)))
