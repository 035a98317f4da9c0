"""Match a list of names against free text without a cross join."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_INLINE_NAMES = 1000
_ANCHOR_LENGTH = 8


class Gazetteer:
    """Case-insensitive substring matcher for a list of places ``(id, nombre)``.

    Up to ``inline_limit`` names are compiled into a single regex, so matching needs no shuffle.
    Longer lists are matched with an equi-join on name suffixes.
    """

    def __init__(self, places: DataFrame, inline_limit: int = MAX_INLINE_NAMES) -> None:
        self._places = places.select(
            F.col("id").alias("_place"), F.lower("nombre").alias("_name")
        )
        top_places_by_id = (
            self._places.orderBy(F.desc("_place")).limit(inline_limit + 1).collect()
        )
        self._inline = (
            top_places_by_id if len(top_places_by_id) <= inline_limit else None
        )
        self.last_id: int | None = (
            top_places_by_id[0]["_place"] if top_places_by_id else None
        )

    def with_matches(self, df: DataFrame, text_col: str, key: str = "id") -> DataFrame:
        """Add ``matched``, the ids of the places named in ``text_col``. ``key`` must uniquely identify a row."""
        if self._inline is None:
            return self._match_by_join(df, text_col, key)
        if not self._inline:
            return df.withColumn("matched", F.array().cast("array<bigint>"))
        names = sorted({name for _, name in self._inline})
        # The regex finds only the longest name at each position, so include names that are prefixes of it.
        ids_by_name = {
            name: [
                place_id for place_id, prefix in self._inline if name.startswith(prefix)
            ]
            for name in names
        }
        id_lookup = F.from_json(
            F.lit(json.dumps(ids_by_name)), "map<string, array<bigint>>"
        )
        matched_names = F.regexp_extract_all(
            F.lower(text_col), F.lit(f"(?=({_build_trie_pattern(names)}))"), 1
        )
        matched_ids = F.array_distinct(
            F.flatten(F.transform(matched_names, lambda name: id_lookup[name]))
        )
        return df.withColumn("matched", F.coalesce(matched_ids, F.array()))

    def _match_by_join(self, df: DataFrame, text_col: str, key: str) -> DataFrame:
        place_suffixes = self._places.withColumn(
            "_anchor", F.right("_name", F.lit(_ANCHOR_LENGTH))
        )
        suffix_lengths = place_suffixes.agg(F.collect_set(F.length("_anchor"))).first()[
            0
        ]
        substrings = (
            df.where(F.isnotnull(text_col))
            .select(
                key,
                F.lower(text_col).alias("_text"),
                F.explode(F.lit(suffix_lengths)).alias("_length"),
            )
            .selectExpr("*", "explode(sequence(1, length(_text) + 1)) AS _start")
            .selectExpr(key, "substring(_text, _start, _length) AS _anchor")
        )
        matches = (
            substrings.join(place_suffixes, "_anchor")
            .join(df.select(key, F.lower(text_col).alias("_text")), key)
            .where(F.contains("_text", "_name"))
            .groupBy(key)
            .agg(F.collect_set("_place").alias("matched"))
        )
        return df.join(matches, key, "left").withColumn(
            "matched", F.coalesce("matched", F.array())
        )


def _build_trie_pattern(names: Sequence[str]) -> str:
    """Build a longest-match regex from sorted names, testing each common prefix only once."""
    branches = []
    for _, group in groupby(filter(None, names), key=lambda name: name[0]):
        group_names = list(group)
        prefix = commonprefix(group_names)
        subpattern = (
            _build_trie_pattern([name[len(prefix) :] for name in group_names])
            if len(group_names) > 1
            else ""
        )
        branches.append(
            "".join(
                char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in prefix
            )
            + subpattern
        )
    if "" in names:
        branches.append("")
    return f"(?:{'|'.join(branches)})"
