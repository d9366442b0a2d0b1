"""One coaching theme per agent, where several cohorts may hold them."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_first_layer(layers: Mapping[str, DataFrame], keys: Sequence[str] = ("icp_client", "expert_id"),
                       carried: Sequence[str] = ("cohort", "coaching_override", "recording_link")) -> DataFrame:
    """Each agent's first layer, in the order given, with that layer's ``carried`` columns.

    ``also_in`` lists the later layers that hold the agent.  Rows with a null key
    belong to nobody.  Where a layer has several rows of an agent, the smallest
    values are taken, nulls first.
    """
    names, out = list(layers), None
    for place, df in enumerate(layers.values()):
        rows = df.dropna(subset=list(keys)).select(*keys, F.lit(place).alias("place"), *carried)
        out = rows if out is None else out.unionByName(rows)
    held = out.groupBy(*keys).agg(F.min(F.struct("place", *carried)).alias("first"),
                                  F.sort_array(F.collect_set("place")).alias("places"))  # as many as layers
    known = F.array(*map(F.lit, names))
    return held.select(*keys, F.get(known, F.col("first.place")).alias("layer"), *(F.col(f"first.{c}") for c in carried),
                       F.transform(F.slice("places", 2, len(names)), lambda place: F.get(known, place)).alias("also_in"))
