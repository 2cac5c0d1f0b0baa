"""Alerts for saved searches over a stream of lines (doc, text, arrived_at)."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lexitally.operators.joins import measure_table_size
from lexitally.operators.search import required_words
from lexitally.operators.tokenize import drop_null_docs, tokens
from lexitally.sources.scratch import cached
from lexitally.streaming.base import StreamJob
from lexitally.streaming.combining import map_side_combine

# Capped because every task holds all saved searches in memory.
MAX_SEARCH_BYTES = 64 << 20

_ALERT_SCHEMA = "search_id bigint, doc string, matched_at timestamp"
_EVENT_COLUMNS = {
    "search_id": "bigint",
    "doc": "string",
    "micros": "bigint",
    "is_new": "boolean",
}


class SearchAlerts(StreamJob):
    """Emit an alert (search_id, doc, matched_at) once a document contains all words of a saved search.

    Each alert is written to `table` once. If late data gives an earlier match time, that time is
    written to `corrections` and applied by `result`. The state holds the earliest arrival time of
    each search word per document, so a micro-batch reads only the state of its own documents.
    """

    def __init__(self, spark: SparkSession, path: str, searches: DataFrame):
        super().__init__(spark, path)
        self._required = required_words(searches).select("search_id", "word")
        self.corrections = self._open_table(
            "corrections", _ALERT_SCHEMA, self._earliest
        )
        self.table = self._open_table("alerts", _ALERT_SCHEMA)

    @staticmethod
    def _earliest(df: DataFrame) -> DataFrame:
        return df.groupBy("search_id", "doc").agg(
            F.min("matched_at").alias("matched_at")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if measure_table_size(self._required)[1] > MAX_SEARCH_BYTES:
            raise ValueError(
                "the searches are too many for one job; divide them among several"
            )
        search_words = F.broadcast(self._required.select("word"))
        doc_tokens = tokens(
            drop_null_docs(stream), "doc", F.unix_micros("arrived_at").alias("micros")
        )
        arrivals = map_side_combine(
            doc_tokens.join(search_words, "word", "semi"), ["doc", "word"]
        )
        return arrivals.groupBy("doc").applyInPandasWithState(
            _make_stateful_matcher(self._required.collect()),
            ", ".join(map(" ".join, _EVENT_COLUMNS.items())),
            "words array<string>, micros array<bigint>",
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["search_id", "doc", F.timestamp_micros("micros").alias("matched_at")]
        with cached(batch):
            self.corrections.append(
                batch_id, batch.where("NOT is_new").select(*columns)
            )
            self.table.append(batch_id, batch.where("is_new").select(*columns))

    def result(self) -> DataFrame:
        return self._earliest(
            self.table.read_unmerged().union(self.corrections.read_unmerged())
        )


def _make_stateful_matcher(
    search_words: list[tuple[int, str]],
) -> Callable[..., Iterator[pd.DataFrame]]:
    """Build a function that updates a document's state and yields new or corrected matches."""
    words_by_search_id = defaultdict(list)
    search_ids_by_word = defaultdict(list)
    for search_id, word in search_words:
        words_by_search_id[search_id].append(word)
        search_ids_by_word[word].append(search_id)

    def get_match_time(search_id: int, arrivals: dict[str, int]) -> int | None:
        times = [arrivals.get(word) for word in words_by_search_id[search_id]]
        return None if None in times else max(times)

    def update_matches(
        key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_arrivals = dict(zip(*state.get)) if state.exists else {}
        arrivals, affected_ids = dict(old_arrivals), set()
        for batch in batches:
            for word, micros in zip(batch["word"].tolist(), batch["micros"].tolist()):
                if word not in arrivals or micros < arrivals[word]:
                    arrivals[word] = micros
                    affected_ids.update(search_ids_by_word[word])
        state.update((list(arrivals), list(arrivals.values())))
        match_times = (
            (id, get_match_time(id, old_arrivals), get_match_time(id, arrivals))
            for id in affected_ids
        )
        if events := [
            (id, *key, new, old is None) for id, old, new in match_times if new != old
        ]:
            yield pd.DataFrame(events, columns=list(_EVENT_COLUMNS))

    return update_matches
