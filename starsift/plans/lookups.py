"""Token lookups against a dictionary table."""

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.functions.arrays import array_sum, collect_in_order, let
from starsift.plans.joins import join_lookup, with_derived_array
from starsift.plans.reuse import materialize, with_pushdown_barrier
from starsift.plans.sizing import broadcast_if_small, collect_if_inlinable
from starsift.validation import InvalidInputError


class TokenLookup:
    """A dictionary from unique string keys to values of any type, such as a lexicon, model weights or a vocabulary.

    A dictionary within ``spark.starsift.inlineRows`` is inlined in the query plan as a literal, and a larger one
    within ``spark.starsift.broadcastBytes`` is broadcast. Both strategies avoid a shuffle and support streaming.
    A dictionary that exceeds both limits falls back to a join, with the same result.
    """

    def __init__(self, lookup_df: DataFrame, key: str, value: Column | str):
        self._entries = (
            lookup_df.where(F.isnotnull(key)).select(key, value).toDF("_key", "_value")
        )
        self._value_type = self._entries.schema["_value"].dataType.simpleString()
        rows = collect_if_inlinable(self._entries)
        self._buckets = self._broadcast = None
        if rows is None:
            self._entries = materialize(self._entries)
            self._broadcast = broadcast_if_small(self._entries)
            has_duplicates = (
                not self._entries.groupBy("_key").count().where("count > 1").isEmpty()
            )
        else:
            self._buckets = _build_hash_buckets(rows)
            has_duplicates = sum(map(len, self._buckets)) < len(rows)
        if has_duplicates:
            raise InvalidInputError(f"the dictionary lists a {key} more than once")

    def keys_if_few(self) -> list[str] | None:
        """Return the keys if the dictionary is small enough to be inlined, otherwise ``None``."""
        return (
            None
            if self._buckets is None
            else [key for bucket in self._buckets for key in bucket]
        )

    def attach(
        self,
        df: DataFrame,
        tokens: Column | str,
        output_col: str,
        *,
        keep_unlisted: bool = False,
    ) -> DataFrame:
        """Add ``output_col``, an array with the dictionary value of each of the row's ``tokens``.

        Tokens missing from the dictionary map to null, or are left unchanged if ``keep_unlisted`` is set.
        """
        if self._broadcast is not None:
            # Spark cannot evaluate a Python UDF once it has been merged with adjacent higher-order array functions.
            tokenized_df = with_pushdown_barrier(df, output_col, tokens)
            return with_pushdown_barrier(
                tokenized_df,
                output_col,
                self._broadcast_values(output_col, keep_unlisted),
            )
        if self._buckets is None:
            return self._attach_by_join(df, tokens, output_col, keep_unlisted)
        # Lookups in a map literal are linear; an array of small maps indexed by hash gives constant-time lookups.
        buckets = F.from_json(
            F.lit(json.dumps([bucket or None for bucket in self._buckets])),
            f"array<map<string, {self._value_type}>>",
        )

        def look_up_token(token: Column) -> Column:
            bucket_index = F.pmod(F.crc32(token), F.lit(len(self._buckets))).cast("int")
            value = F.try_element_at(F.get(buckets, bucket_index), token)
            return F.coalesce(value, token) if keep_unlisted else value

        return df.withColumn(output_col, F.transform(tokens, look_up_token))

    def attach_total(
        self, df: DataFrame, tokens: Column | str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, a struct of the row's token count (``tokens``) and the sum of their values (``total``).

        Each row must have at least one token. For a large dictionary, values are partially aggregated before the
        shuffle, so one sum is shuffled per row instead of all its tokens.
        """

        def aggregate_totals(keyed_df: DataFrame) -> DataFrame:
            tokens_df = keyed_df.select("_row", F.explode(tokens).alias("_key"))
            joined_df = join_lookup(
                tokens_df, self._entries, ["_key"], "left", salt_by=["_row"]
            )
            agg_expr = F.expr(
                "array(struct(int(count(*)) AS tokens, coalesce(sum(_value), 0D) AS total))"
            )
            return joined_df.groupBy("_row").agg(agg_expr)

        if self._buckets is None and self._broadcast is None:
            return with_derived_array(df, output_col, aggregate_totals).withColumn(
                output_col, F.get(output_col, 0)
            )
        total = let(
            output_col,
            lambda arr: F.struct(
                F.size(arr).alias("tokens"), array_sum(arr).alias("total")
            ),
        )
        return self.attach(df, tokens, output_col).withColumn(output_col, total)

    def _broadcast_values(self, tokens_col: str, keep_unlisted: bool) -> Column:
        entries = self._broadcast

        @F.arrow_udf(f"array<{self._value_type}>")
        def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            keys = pd.Index(entries.value["_key"].to_pylist())
            values = entries.value["_value"].combine_chunks()
            for batch in batches:
                flat_tokens = batch.flatten()
                encoded = flat_tokens.dictionary_encode()
                key_indices = keys.get_indexer(encoded.dictionary.to_pylist())
                token_values = values.take(
                    pa.array(key_indices, mask=key_indices < 0)
                ).take(encoded.indices)
                if keep_unlisted:
                    token_values = token_values.fill_null(flat_tokens)
                offsets = pa.array(
                    np.append(0, batch.value_lengths().fill_null(0)).cumsum(),
                    pa.int32(),
                )
                yield pa.ListArray.from_arrays(
                    offsets, token_values, mask=batch.is_null()
                )

        return look_up(tokens_col)

    def _attach_by_join(
        self, df: DataFrame, tokens: Column | str, output_col: str, keep_unlisted: bool
    ) -> DataFrame:
        def collect_values(keyed_df: DataFrame) -> DataFrame:
            tokens_df = keyed_df.select(
                "_row", F.posexplode(tokens).alias("_position", "_key")
            )
            joined_df = join_lookup(
                tokens_df, self._entries, ["_key"], "left", salt_by=["_row"]
            )
            value = F.coalesce("_value", "_key") if keep_unlisted else "_value"
            return joined_df.groupBy("_row").agg(collect_in_order(value, "_position"))

        return with_derived_array(df, output_col, collect_values)


def _build_hash_buckets(rows: list[Row]) -> list[dict]:
    buckets = [{} for _ in range(len(rows) // 2 + 1)]
    for row in rows:
        key, value = row.asDict(recursive=True).values()
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return buckets
