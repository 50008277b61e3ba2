"""Port dictionary and port-code lookup for printed port names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import clean_text, norm_key

def squashed(c) -> "F.Column":
    """A port name reduced to its upper-case letters, for a lenient lookup."""
    return F.nullif(F.regexp_replace(F.upper(F.col(c) if isinstance(c, str) else c),
                                     r"(?U)[^\p{L}]", ""), F.lit(""))


def load_port_dictionary(ports: DataFrame, squash: bool = False) -> DataFrame:
    """One code per normalised name: the smallest, with the number of distinct codes.

    With ``squash`` names are keyed by their letters only, so 'Los Angeles' finds
    'LOSANGELES'; the default keeps the strict key (trimmed, upper-cased).
    """
    key = squashed("name") if squash else norm_key("name")
    keyed = (ports.select(key.alias("name_key"), clean_text("code").alias("code"))
             .where(F.col("name_key").isNotNull() & F.col("code").isNotNull()))
    return keyed.groupBy("name_key").agg(F.min("code").alias("code"),
                                         F.countDistinct("code").cast("int").alias("n_codes"))


def attach_port_codes(lines: DataFrame, dictionary: DataFrame,
                      pol: str = "loading_port", pod: str = "destination",
                      squash: bool = False) -> DataFrame:
    """Codes for the printed loading and destination names; a miss or a blank is NULL.

    Matching is strict by default: trimmed and upper-cased, but inner spaces and
    suffixes count. With ``squash`` (and a dictionary loaded with ``squash``) only the
    letters are compared.
    """
    dim = dictionary.select("name_key", "code")
    key = squashed if squash else norm_key
    keyed = lines.withColumns({"__pol": key(pol), "__pod": key(pod)})
    a = dim.select(F.col("name_key").alias("__pol"), F.col("code").alias("pol_code"))
    b = dim.select(F.col("name_key").alias("__pod"), F.col("code").alias("pod_code"))
    return (keyed.join(a, "__pol", "left").join(b, "__pod", "left").drop("__pol", "__pod"))
