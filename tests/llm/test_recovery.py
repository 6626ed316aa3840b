"""Test that operators return the same rows after losing part of their shuffle output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.llm import conversations, groups, pivot_index, sharding
from creditloom.llm.conversations import repair_conversations, build_repair_report
from creditloom.llm.embedding_dedup import similar_vectors
from creditloom.llm.importance import HashedNgrams, ImportanceModel, resample
from creditloom.llm.minhash import near_duplicates
from creditloom.llm.mixing import round_robin_weights, plan_mix
from creditloom.llm.pivot_index import PivotIndex, quantise_embeddings
from creditloom.llm.substring_dedup import remove_duplicate_substrings
from creditloom.session import checkpointed
from tests.support import assert_same_rows

OPERATORS = {
    "vectors": ("embeddings", similar_vectors),
    "mix": ("documents", lambda docs: plan_mix(docs, round_robin_weights((1, 2, 3)))),
    "shards": ("documents", lambda docs: sharding.shuffle_into_shards(docs, 5)),
    "repeats": (
        "documents",
        lambda docs: remove_duplicate_substrings(docs).drop("spans"),
    ),
    "shingles": ("documents", near_duplicates),
    "turns": (
        "conversations",
        lambda turns: build_repair_report(repair_conversations(turns)),
    ),
    "products": (
        "embeddings",
        lambda df: PivotIndex.build(quantise_embeddings(df)).search(
            quantise_embeddings(df), 3
        ),
    ),
    "draws": (
        "documents",
        lambda docs: resample(
            docs, ImportanceModel.fit(docs, docs, HashedNgrams()), 10
        ),
    ),
}


class ShuffleLossInjector:
    """Simulate losing one of two executors by unregistering half of the shuffle map outputs."""

    def __init__(self, spark):
        self._environment = spark.sparkContext._jsc.sc().env()
        self._tracker = self._environment.mapOutputTracker()
        self._seen, self.files = self._shuffles(), 0

    def _shuffles(self):
        return set(
            map(int, self._tracker.shuffleStatuses().keys().mkString(" ").split())
        )

    def strike(self, df):
        """Run all shuffles of `df`, then unregister some map outputs to force recomputation."""
        df._jdf.queryExecution().toRdd()
        block_manager_id = self._environment.blockManager().blockManagerId()
        for shuffle_id in self._shuffles() - self._seen:
            self._seen.add(shuffle_id)
            status = self._tracker.shuffleStatuses().get(shuffle_id)
            for map_index in range(
                0, self._tracker.getNumAvailableOutputs(shuffle_id), 2
            ):
                status.get().removeMapOutput(map_index, block_manager_id)
                self.files += 1
        return df


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, small_dir, tmp_path, monkeypatch, name
):
    table_name, operator = OPERATORS[name]
    rows = pq.read_table(f"{small_dir}/{table_name}.parquet")
    duplicates = rows[:60].set_column(0, rows.field(0), pa.array(range(-60, 0)))
    pq.write_table(pa.concat_tables([rows, duplicates]), tmp_path / "rows.parquet")
    rows = spark.read.parquet(str(tmp_path / "rows.parquet")).repartition(4)
    monkeypatch.setattr(sharding, "SLICE_ROWS", 16)
    expected = operator(rows).toArrow()

    injector = ShuffleLossInjector(spark)
    for module in (groups, conversations, pivot_index):
        monkeypatch.setattr(
            module, "checkpointed", lambda df: checkpointed(injector.strike(df))
        )
    assert_same_rows(injector.strike(operator(rows)), expected)
    assert injector.files > 2
