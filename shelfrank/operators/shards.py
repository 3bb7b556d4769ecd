"""Size-bounded shards that share a vector table too large to broadcast.

In each step, every shard processes its rows and contributes one vector per key it uses. A key used by only one
shard is private, and its vector stays local. Shared vectors are summed by key, and each sum is sent back only to
the shards that use it. Rows and private vectors are stored in bucketed tables, so only shared vectors are shuffled.
With only a few shards, all vectors are shuffled, which gives the same sums in fewer jobs.

The shuffled messages are many times larger than the sums. Large numbers of shards therefore run in waves of a few
shards per core, and each wave's messages are aggregated and released before the next wave starts.

Vectors can also persist as state across steps. Shards then send updates only for the keys they accessed and receive
only the vectors they need next. Between accesses, a vector is neither shuffled nor rewritten.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)

from shelfrank.functions.vectors import array_literal
from shelfrank.kernels.arrays import (
    to_contiguous_array,
    is_single_precision,
    pack_matrix,
    sparse_dense_matmul,
    unpack_floats,
)
from shelfrank.operators import parcels
from shelfrank.session import (
    MAX_GROUP_ROWS,
    MAX_SHUFFLED_SHARDS,
    MAX_WAVE_SHARDS_PER_CORE,
    get_parallelism,
)
from shelfrank.sources.store import Scratch, enable_shuffle_cleanup

ShardFunction = Callable[[pa.Table, pa.Table | None], pa.Table]
MergeFunction = Callable[[pa.Table], pa.Table]
PhaseKeysFunction = Callable[[pa.Table, int], np.ndarray]

_SUMS_SCHEMA = "shard int, key long, shards array<int>, vector binary"
# Starting at this id, Spark's hash maps the first 2, 4 or 8 shards one-to-one onto the same number of buckets.
_FIRST_SHARD, _EVENLY_HASHED = 1404, 8
_CANDIDATES_PER_SHARD = 32
_MAX_BUCKETS = 1 << 16
# Sentinel sender id that marks a key's stored vector, before updates are applied.
_STORED_SENDER_ID = -1


class UpdateRule(Protocol):
    """Defines how packed updates are combined and applied. `key_indices` maps each update to its index in `keys`."""

    def combine(
        self, keys: np.ndarray, key_indices: np.ndarray, updates: pa.Array
    ) -> pa.Array:
        """Combine the updates into one per key."""

    def apply(
        self,
        keys: np.ndarray,
        stored: pa.Array,
        key_indices: np.ndarray,
        updates: pa.Array,
    ) -> pa.Array:
        """Return each key's vector after applying the updates. `stored` is null for new keys."""


class ShardSums(NamedTuple):
    """The output of a step: shard-local vectors (only the private ones are used) and cross-shard sums."""

    own: DataFrame
    shared: DataFrame

    def where(self, condition: Column) -> ShardSums:
        return ShardSums(*(df.where(condition) for df in self))

    def union(self, other: ShardSums) -> ShardSums:
        return ShardSums(*map(DataFrame.union, self, other))

    def table(self) -> DataFrame:
        """Return the private and shared vectors as one (key, vector) DataFrame."""
        return (
            self.own.where("is_private")
            .select("key", "vector")
            .union(self.shared.select("key", "vector"))
        )


class _StepSchedule(NamedTuple):
    """A zero-based step in a periodic schedule. A booking (key subscription) is shard address * period + phase."""

    step: int
    period: int
    keys_in: PhaseKeysFunction

    def bookings(self, rows: pa.Table, private_keys: pa.Array) -> list[pa.Table]:
        """For each phase, build a subscription message with no update for every shared key the shard accesses."""
        first_booking = rows["shard"][0].as_py() * self.period
        excluded_keys = private_keys.to_numpy()
        shared_keys = (
            np.setdiff1d(self.keys_in(rows, phase), excluded_keys)
            for phase in range(self.period)
        )
        return [
            _build_messages(booking, keys, pa.nulls(len(keys), pa.binary()), True)
            for booking, keys in enumerate(shared_keys, first_booking)
        ]

    def present_users(self) -> Column:
        """Return the addresses of the shards subscribed to a key in the current step."""
        current_bookings = f"filter(shards, booking -> booking % {self.period} = {self.step % self.period})"
        return expr(
            f"transform({current_bookings}, booking -> int(booking div {self.period}))"
        )

    def next_step(self) -> Column:
        """Return the next step in which any shard is subscribed to a key."""
        step_offsets = transform(
            "shards", lambda booking: pmod(booking - (self.step + 1), lit(self.period))
        )
        return array_min(step_offsets) + (self.step + 1)


class Shards:
    """Rows partitioned by an int column `shard` (0 to count - 1), materialized once as one packed block per shard.

    `keys_fn` returns the keys that a shard's rows use. Contributions to any other key are treated as shared. If the
    shards are too small to justify one task each, pass a lower number of `tasks`. `annotate` can add columns derived
    from a shard's private keys before any shard function runs. In the rows passed to these functions, `number` is
    the shard index plus a fixed offset, and `shard` is the address used to route messages.
    """

    def __init__(
        self,
        rows: DataFrame,
        count: int,
        keys_fn: Callable[[pa.Table], np.ndarray],
        scratch: Scratch,
        tasks: int = 0,
        annotate: Callable[
            [pa.Table, pa.Array], pa.Table
        ] = lambda rows, private_keys: rows,
    ):
        self.count = count
        self._scratch = scratch
        self._owners = min(tasks or count, count)
        self._annotate = annotate
        has_few_tasks = self._owners <= _EVENLY_HASHED
        self._buckets = (
            1 << (self._owners - 1).bit_length()
            if has_few_tasks
            else min(self._owners, _MAX_BUCKETS)
        )
        self._keeps_private = keeps_private = count > MAX_SHUFFLED_SHARDS.of(
            scratch.spark
        )
        num_waves = math.ceil(
            self._owners
            / (
                MAX_WAVE_SHARDS_PER_CORE.of(scratch.spark)
                * get_parallelism(scratch.spark)
            )
        )
        addresses = _find_balanced_addresses(scratch.spark, count, self._buckets)
        addresses_by_wave = np.array_split(addresses, num_waves if keeps_private else 1)
        self._waves = [
            col("shard").between(int(wave[0]), int(wave[-1]))
            for wave in addresses_by_wave
        ]
        self._tables_of: dict[DataFrame, list[DataFrame]] = {}

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in parcels.coalesce_batches(batches):
                yield from parcels.pack_by_address(
                    chunk, chunk["shard"].to_numpy()
                ).to_batches()

        def build_block(shard_parcels: pa.Table) -> pa.Table:
            shard_rows = pa.concat_tables(
                parcels.unpack_parcels(shard_parcels["parcel"])
            )
            keys = pa.array(
                [keys_fn(shard_rows) if keeps_private else []], pa.list_(pa.int64())
            )
            return pa.table(
                {
                    "shard": shard_rows["shard"][:1],
                    "rows": [_serialize_table(shard_rows)],
                    "keys": keys,
                }
            )

        address = get(array_literal(addresses, "int"), "shard")
        addressed_df = rows.withColumns(
            {"number": col("shard") + _FIRST_SHARD, "shard": address}
        )
        packed_df = addressed_df.mapInArrow(pack_batches, parcels.PARCEL_SCHEMA).select(
            col("address").cast("int").alias("shard"), "parcel"
        )
        blocks = self._bucketed(packed_df).applyInArrow(
            build_block, "shard int, rows binary, keys array<long>"
        )
        blocks = self._keep_by_shard(blocks)
        self._layout = blocks.withColumnRenamed("keys", "private_keys")
        if keeps_private:
            shards_by_key = blocks.select(
                "shard", explode("keys").alias("key")
            ).groupBy("key")
            private_keys_df = shards_by_key.agg(
                F.min("shard").alias("shard"), F.count("*").alias("users")
            ).where(col("users") == 1)
            private_keys_df = self._bucketed(private_keys_df).agg(
                collect_list("key").alias("private_keys")
            )
            private_keys_df = self._keep_by_shard(private_keys_df)
            self._layout = blocks.drop("keys").unionByName(
                private_keys_df, allowMissingColumns=True
            )

    def apply(
        self, shard_fn: ShardFunction, sums: ShardSums | None, schema: str
    ) -> DataFrame:
        """Call `shard_fn` with each shard's rows and its (key, vector) subset of `sums`, sorted by key."""
        wave_results = [
            self._apply(
                lambda rows, vectors, _: shard_fn(rows, vectors),
                sums,
                schema,
                wave_filter,
            )
            for wave_filter in self._waves
        ]
        return (
            reduce(DataFrame.union, map(self._keep, wave_results))
            if len(wave_results) > 1
            else wave_results[0]
        )

    def apply_to_private(
        self, shard_fn: ShardFunction, sums: ShardSums, schema: str
    ) -> DataFrame:
        """Like `apply`, but with private vectors only, avoiding a shuffle. Return no rows if the shards store none."""
        private_sums = sums._replace(shared=sums.shared.limit(0))
        result = self._apply(
            lambda rows, vectors, _: shard_fn(rows, vectors),
            private_sums,
            schema,
            lit(True),
        )
        return result if self._keeps_private else result.limit(0)

    def step(
        self, shard_fn: ShardFunction, sums: ShardSums | None, width: int
    ) -> ShardSums:
        """Sum the `build_contribution` tables that `shard_fn` returns for each shard, and materialize the result.

        Sums keep the precision of their inputs. With very many shards, inputs are pre-aggregated by sender group.
        """

        def compute_contributions(
            rows: pa.Table, vectors: pa.Table | None, private_keys: pa.Array
        ) -> pa.Table:
            contributions = shard_fn(rows, vectors)
            return contributions.append_column(
                "is_private", pc.is_in(contributions["key"], private_keys)
            )

        sum_by_key = partial(_merge_by_key, partial(_sum_vectors, width))
        if len(self._waves) == 1:
            local_df, shared_df = self._exchange(
                compute_contributions, sums, self._waves[0], sum_by_key, sum_by_key
            )
            return ShardSums(local_df, self._keep(shared_df))
        private_tables, subtotals = [], []
        for wave_filter in self._waves:
            local_df, shared_df = self._exchange(
                compute_contributions, sums, wave_filter, sum_by_key, sum_by_key
            )
            private_tables.append(self._keep_by_shard(local_df.where("is_private")))
            subtotals.append(self._keep(shared_df))
            self._scratch.release(local_df)
        totals = self._keep(
            self._by_owner(reduce(DataFrame.union, subtotals), 1, sum_by_key)
        )
        for table in subtotals:
            self._scratch.release(table)
        local_df = reduce(DataFrame.union, private_tables)
        self._tables_of[local_df] = private_tables
        return ShardSums(local_df, totals)

    def update_in_turn(
        self,
        shard_fns: Sequence[ShardFunction],
        rule: UpdateRule,
        period: int,
        phase_keys_fn: PhaseKeysFunction,
    ) -> ShardSums:
        """Apply the `build_sparse_updates` output of each of `shard_fns` in order, and return all vectors, materialized.

        A shard must access the same keys every `period` steps, given by `phase_keys_fn(rows, phase)` with zero-based
        phases. The tables of the last `period` steps then hold all vectors. The final step consolidates the private
        ones. A shared vector records the phases of all its subscribers and stays in its table until its `due` step.
        """
        state, local_tables, shared_tables = None, [], []
        for step_number, shard_fn in enumerate(shard_fns, 1):
            is_last = step_number == len(shard_fns)
            local_df, shared_df = self._update(
                shard_fn,
                state,
                rule,
                _StepSchedule(step_number - 1, period, phase_keys_fn),
                is_last,
            )
            shared_tables.append(shared_df)
            if len(shared_tables) > period:
                self._scratch.release(shared_tables.pop(0))
            if self._keeps_private:
                local_tables.append(local_df)
                while len(local_tables) > (1 if is_last else period):
                    self._scratch.release(local_tables.pop(0))
                tables_with_age = (
                    table.withColumn("age", lit(age))
                    for age, table in enumerate(reversed(local_tables))
                )
                local_df = reduce(DataFrame.union, tables_with_age)
            is_needed = (
                col("due") >= step_number if is_last else col("due") == step_number
            )
            state = ShardSums(
                local_df,
                reduce(DataFrame.union, shared_tables).where(is_needed).drop("due"),
            )
        return state

    def _update(
        self,
        shard_fn: ShardFunction,
        state: ShardSums | None,
        rule: UpdateRule,
        schedule: _StepSchedule,
        write_all_private: bool,
    ) -> ShardSums:
        combine_updates, apply_updates = (
            partial(_merge_by_key, partial(merge, rule))
            for merge in (_combine_updates, _apply_updates)
        )

        def compute_contributions(
            rows: pa.Table, vectors: pa.Table | None, private_keys: pa.Array
        ) -> pa.Table:
            messages = shard_fn(rows, vectors)
            is_private = pc.is_in(messages["key"], private_keys)
            private_messages = [messages.filter(is_private)]
            shared_updates = messages.filter(
                pc.and_not(messages["vector"].is_valid(), is_private)
            )
            shared_messages = [
                _build_messages(
                    _STORED_SENDER_ID,
                    shared_updates["key"].to_numpy(),
                    to_contiguous_array(shared_updates["vector"]),
                    False,
                )
            ]
            if vectors is None:
                shared_messages += schedule.bookings(rows, private_keys)
            else:
                is_new = pc.invert(
                    pc.is_in(
                        private_messages[0]["key"], to_contiguous_array(vectors["key"])
                    )
                )
                private_messages = [
                    private_messages[0].filter(
                        pc.or_(is_new, private_messages[0]["vector"].is_valid())
                    )
                ]
                keys_to_write = (
                    private_keys
                    if write_all_private
                    else to_contiguous_array(private_messages[0]["key"])
                )
                stored_vectors = vectors.filter(pc.is_in(vectors["key"], keys_to_write))
                private_messages.append(
                    _build_messages(
                        _STORED_SENDER_ID,
                        stored_vectors["key"].to_numpy(),
                        to_contiguous_array(stored_vectors["vector"]),
                        False,
                    )
                )
            result = pa.concat_tables(
                [apply_updates(pa.concat_tables(private_messages)), *shared_messages]
            )
            result = result.set_column(
                0, "shard", pa.repeat(rows["shard"][0], len(result))
            )
            return result.append_column(
                "is_private", pc.is_in(result["key"], private_keys)
            )

        stored_df = state and state.shared.withColumn("shard", lit(_STORED_SENDER_ID))
        routed_state = state and state._replace(
            shared=state.shared.withColumn("shards", schedule.present_users())
        )
        local_df, shared_df = self._exchange(
            compute_contributions,
            routed_state,
            lit(True),
            combine_updates,
            apply_updates,
            stored_df,
        )
        return ShardSums(
            local_df, self._keep(shared_df.withColumn("due", schedule.next_step()))
        )

    def _exchange(
        self,
        contribution_fn: Callable,
        sums: ShardSums | None,
        wave_filter: Column,
        partial_merge: MergeFunction,
        final_merge: MergeFunction,
        stored_df: DataFrame | None = None,
    ) -> ShardSums:
        contributions = self._apply(
            contribution_fn, sums, f"{_SUMS_SCHEMA}, is_private boolean", wave_filter
        )
        local_df = contributions.limit(0)
        if self._keeps_private:
            local_df = contributions = self._keep_by_shard(contributions)
        shared_df = contributions.where("NOT is_private").drop("is_private")
        num_groups = self.count
        while (num_groups := math.ceil(num_groups / self._fan)) > 1:
            shared_df = self._by_owner(shared_df, num_groups, partial_merge)
        return ShardSums(
            local_df,
            self._by_owner(
                shared_df if stored_df is None else shared_df.union(stored_df),
                1,
                final_merge,
            ),
        )

    def _by_owner(
        self, rows: DataFrame, num_groups: int, merge: MergeFunction
    ) -> DataFrame:
        assigned_df = rows.withColumn(
            "owner", pmod(F.hash("key", col("shard") % num_groups), self._owners)
        )
        grouped = assigned_df.repartitionById(self._owners, "owner").groupBy("owner")
        return grouped.applyInArrow(lambda group: merge(group), _SUMS_SCHEMA)

    def release(self, sums: ShardSums) -> None:
        """Release the scratch storage of a step's sums. They must not be read afterwards."""
        for df in sums if self._keeps_private else [sums.shared]:
            for table in self._tables_of.pop(df, [df]):
                self._scratch.release(table)

    def _keep(self, df: DataFrame) -> DataFrame:
        with enable_shuffle_cleanup(self._scratch.spark):
            return self._scratch.keep(df)

    def _keep_by_shard(self, df: DataFrame) -> DataFrame:
        with enable_shuffle_cleanup(self._scratch.spark):
            return self._scratch.keep_bucketed(df, "shard", self._buckets)

    @property
    def _fan(self) -> int:
        return max(MAX_GROUP_ROWS.of(self._scratch.spark), 2)

    def _bucketed(self, df: DataFrame) -> GroupedData:
        return df.repartition(self._buckets, "shard").groupBy("shard")

    def _replies(self, shared_df: DataFrame) -> DataFrame:
        """Explode each sum into one row per recipient shard. Hot keys are spread across tasks to avoid skew."""
        max_fanout = self._fan
        replies = shared_df.select("shards", "key", "vector")
        if self.count > max_fanout:
            starts = sequence(lit(1), size("shards"), lit(max_fanout))
            recipient_chunks = explode(
                transform(starts, lambda start: F.slice("shards", start, max_fanout))
            )
            hot_key_replies = (
                replies.where(size("shards") > max_fanout)
                .withColumn("shards", recipient_chunks)
                .repartition(self.count)
            )
            replies = replies.where(size("shards") <= max_fanout).union(hot_key_replies)
        return replies.select(explode("shards").alias("shard"), "key", "vector")

    def _apply(
        self,
        shard_fn: Callable[..., pa.Table],
        sums: ShardSums | None,
        schema: str,
        wave_filter: Column,
    ) -> DataFrame:
        annotate = self._annotate

        def process_shard(shard_data: pa.Table, replies: pa.Table | None) -> pa.Table:
            rows = pa.ipc.open_stream(
                shard_data["rows"].drop_null()[0].as_buffer()
            ).read_all()
            vectors = None
            if replies is not None:
                vector_tables = (
                    table.select(["key", "vector"])
                    for table in (_get_latest_private_rows(shard_data), replies)
                )
                vectors = pa.concat_tables(vector_tables).sort_by("key")
            private_keys = to_contiguous_array(
                pc.list_flatten(shard_data["private_keys"])
            )
            return shard_fn(annotate(rows, private_keys), vectors, private_keys)

        def process_shard_without_vectors(shard_data: pa.Table) -> pa.Table:
            return process_shard(shard_data, None)

        layout = self._layout.where(wave_filter)
        if sums is None:
            return layout.groupBy("shard").applyInArrow(
                process_shard_without_vectors, schema
            )
        private_df = (
            sums.own.where("is_private").where(wave_filter).drop("shards", "is_private")
        )
        local_by_shard = layout.unionByName(
            private_df, allowMissingColumns=True
        ).groupBy("shard")
        return local_by_shard.cogroup(
            self._bucketed(self._replies(sums.shared).where(wave_filter))
        ).applyInArrow(process_shard, schema)


def build_contribution(
    rows: pa.Table, keys: np.ndarray, vectors: np.ndarray, reply: bool = True
) -> pa.Table:
    """Build the contribution to distinct `keys` from the shard holding `rows`. `reply` requests their sums."""
    return _build_messages(rows["shard"][0].as_py(), keys, pack_matrix(vectors), reply)


def build_sparse_updates(
    rows: pa.Table, keys: np.ndarray, updates: pa.Array, requested_keys: np.ndarray
) -> pa.Table:
    """Build updates to distinct `keys` from the shard holding `rows`, plus requests for the vectors it needs next."""
    all_keys = np.concatenate(
        [keys, np.setdiff1d(requested_keys, keys, assume_unique=True)]
    )
    padded_updates = pa.concat_arrays(
        [updates, pa.nulls(len(all_keys) - len(keys), updates.type)]
    )
    return _build_messages(
        rows["shard"][0].as_py(),
        all_keys,
        padded_updates,
        np.isin(all_keys, requested_keys),
    )


def _find_balanced_addresses(
    spark: SparkSession, count: int, num_buckets: int
) -> list[int]:
    """Return sorted addresses that Spark hashes evenly across buckets. The largest bucket determines step runtime."""
    if count <= _EVENLY_HASHED:
        return list(range(_FIRST_SHARD, _FIRST_SHARD + count))
    candidates = spark.range(_FIRST_SHARD, _FIRST_SHARD + _CANDIDATES_PER_SHARD * count)
    rank_in_bucket = row_number().over(
        Window.partitionBy(pmod(F.hash(col("id").cast("int")), num_buckets)).orderBy(
            "id"
        )
    )
    return sorted(
        row.id
        for row in candidates.withColumn("turn", rank_in_bucket)
        .orderBy("turn", "id")
        .take(count)
    )


def _build_messages(
    sender: int, keys: np.ndarray, vectors: pa.Array, reply: np.ndarray | bool
) -> pa.Table:
    senders = np.full(len(keys), sender, np.int32)
    offsets = np.cumulative_sum(
        np.broadcast_to(reply, len(keys)), dtype=np.int32, include_initial=True
    )
    recipients = pa.ListArray.from_arrays(offsets, senders[: offsets[-1]])
    return pa.table(
        {"shard": senders, "key": keys, "shards": recipients, "vector": vectors}
    )


def _get_latest_private_rows(shard_data: pa.Table) -> pa.Table:
    """Return the private vector rows, deduplicated by key to the latest version (lowest `age`)."""
    shard_data = shard_data.filter(shard_data["key"].is_valid())
    if "age" not in shard_data.column_names:
        return shard_data
    age_order = np.argsort(shard_data["age"].to_numpy())
    return shard_data.take(
        age_order[
            np.unique(shard_data["key"].to_numpy()[age_order], return_index=True)[1]
        ]
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


class _KeyGroups(NamedTuple):
    """A table's distinct keys, plus each row's index (`places`) and key index (`owners`) in (key, sender) order."""

    keys: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    table: pa.Table

    def where(self, condition: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
        """Return the key indices and vectors of the rows that match `condition` and have a non-null vector."""
        mask = pc.and_(condition, self.table["vector"].is_valid()).to_numpy()[
            self.places
        ]
        return self.owners[mask], to_contiguous_array(
            self.table["vector"].take(self.places[mask])
        )


def _merge_by_key(merge: Callable[[_KeyGroups], pa.Array], rows: pa.Table) -> pa.Table:
    """Merge messages into one row per key, concatenating their recipient lists."""
    keys = rows["key"].to_numpy()
    senders = rows["shard"].to_numpy()
    order = np.lexsort((senders, keys))
    distinct_keys, starts, key_indices = np.unique(
        keys[order], return_index=True, return_inverse=True
    )
    vectors = merge(_KeyGroups(distinct_keys, order, key_indices, rows))
    recipient_lists = to_contiguous_array(rows["shards"]).take(order)
    recipients = pa.ListArray.from_arrays(
        recipient_lists.offsets.take(np.append(starts, len(order))),
        recipient_lists.values,
    )
    return pa.table(
        {
            "shard": senders[order[starts]],
            "key": distinct_keys,
            "shards": recipients,
            "vector": vectors,
        }
    )


def _sum_vectors(width: int, terms: _KeyGroups) -> pa.Array:
    packed = terms.table["vector"]
    num_keys = len(terms.keys)
    totals = sparse_dense_matmul(
        terms.owners,
        terms.places,
        np.ones(len(packed)),
        unpack_floats(packed, width),
        num_keys,
    )
    is_float32 = (
        np.bincount(
            terms.owners, is_single_precision(packed, width)[terms.places], num_keys
        )
        > 0
    )
    return (
        pc.if_else(is_float32, pack_matrix(np.float32(totals)), pack_matrix(totals))
        if is_float32.any()
        else pack_matrix(totals)
    )


def _combine_updates(rule: UpdateRule, terms: _KeyGroups) -> pa.Array:
    return rule.combine(
        terms.keys, *terms.where(pc.not_equal(terms.table["shard"], _STORED_SENDER_ID))
    )


def _apply_updates(rule: UpdateRule, terms: _KeyGroups) -> pa.Array:
    is_stored = pc.equal(terms.table["shard"], _STORED_SENDER_ID)
    key_indices, vectors = terms.where(is_stored)
    stored = vectors.take(
        pc.index_in(np.arange(len(terms.keys)), pa.array(key_indices))
    )
    return rule.apply(terms.keys, stored, *terms.where(pc.invert(is_stored)))
