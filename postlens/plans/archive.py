"""Score the full archive in persisted stages so that an interrupted run can be resumed."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from postlens.operators.cleaning import with_cleaned_text
from postlens.operators.metrics import METRICS_SCHEMA, group_metrics
from postlens.operators.posts import normalize
from postlens.operators.sentiment import with_sentiment
from postlens.session import create_literal_df
from postlens.sources.files import FileDataset
from postlens.sources.schemas import column_names
from postlens.sources.storage import Storage
from postlens.sources.tables import InputTables

DEFAULT_PARTS = 8
INPUTS = (
    "posts emoji_names contractions stop_words word_forms lexicon modifiers".split()
)

_POST_SCHEMA = "id string, community string, score bigint, comments bigint"
STAGE_SCHEMAS = {
    "cleaned": f"{_POST_SCHEMA}, processed_title string, processed_selftext string",
    "sentiment": (
        f"{_POST_SCHEMA}, combined_polarity double, combined_compound double, combined_sentiment double"
    ),
    "statistics": f"community string, {METRICS_SCHEMA}",
}


class ArchiveScoringJob:
    """Writes each stage in `STAGE_SCHEMAS` as a table in `output_dir`.

    The sentiment stage runs in `n_parts` steps, one per partition. A step is complete only once its
    marker file exists under `status`; the marker is written after the data. Partial output from an
    interrupted step is overwritten on retry. A run fails if any of the `INPUTS` has changed since
    the first run.
    """

    def __init__(
        self, tables: InputTables, output_dir: str, n_parts: int = DEFAULT_PARTS
    ):
        if n_parts < 1:
            raise ValueError("The scoring needs at least one part")
        self._tables = tables
        self._folder = output_dir
        self._storage = Storage(tables.spark)
        self._n_parts = n_parts
        if self._is_done("cleaned"):
            marker = json.loads(self._storage.read_text(self._record("cleaned")))
            self._n_parts = marker["n_parts"]

    def run(self, max_steps: int | None = None) -> list[str]:
        """Run the pending steps, up to `max_steps` if given, and return their names."""
        self._storage.claim(self._folder, self._tables.fingerprint(*INPUTS))
        steps = self._steps()
        pending = [name for name in steps if not self._is_done(name)][:max_steps]
        for name in pending:
            steps[name]()
            marker = {
                "finished_at": datetime.now(UTC).isoformat(),
                "n_parts": self._n_parts,
            }
            self._storage.create(self._record(name), json.dumps(marker))
        return pending

    def status(self) -> dict[str, str]:
        """Return the status of each stage: 'pending', 'partial' or 'complete'."""

        def get_stage_status(stage: str) -> str:
            done = [
                self._is_done(name) for name in self._steps() if name.startswith(stage)
            ]
            if all(done):
                return "complete"
            return "partial" if any(done) else "pending"

        return {stage: get_stage_status(stage) for stage in STAGE_SCHEMAS}

    def read(self, stage: str) -> DataFrame:
        """Read the output table of a completed stage."""
        if self.status()[stage] != "complete":
            raise RuntimeError(f"The stage '{stage}' in {self._folder} is not complete")
        stage_df = FileDataset(f"{self._folder}/{stage}").read(
            self._tables.spark, STAGE_SCHEMAS[stage]
        )
        return stage_df.select(column_names(STAGE_SCHEMAS[stage]))

    def _steps(self) -> dict[str, Callable[[], None]]:
        scoring_steps = {
            f"sentiment/part={n}": partial(self._score, n) for n in range(self._n_parts)
        }
        return {"cleaned": self._clean, **scoring_steps, "statistics": self._summarize}

    def _clean(self) -> None:
        cleaned_df = with_cleaned_text(
            normalize(self._tables.texts("posts")), self._tables.words
        )
        partition_col = pmod(xxhash64("id"), lit(self._n_parts)).alias("part")
        target = FileDataset(f"{self._folder}/cleaned")
        target.write(
            cleaned_df.select(*column_names(STAGE_SCHEMAS["cleaned"]), partition_col),
            partition_by="part",
        )

    def _score(self, partition_id: int) -> None:
        spark = self._tables.spark
        source_path = f"{self._folder}/cleaned/part={partition_id}"
        if self._storage.exists(source_path):
            cleaned_df = FileDataset(source_path).read(spark, STAGE_SCHEMAS["cleaned"])
        else:
            cleaned_df = create_literal_df(spark, [], STAGE_SCHEMAS["cleaned"])
        scored_df = with_sentiment(cleaned_df, self._tables.words)
        target = FileDataset(f"{self._folder}/sentiment/part={partition_id}")
        target.write(scored_df.select(column_names(STAGE_SCHEMAS["sentiment"])))

    def _summarize(self) -> None:
        FileDataset(f"{self._folder}/statistics").write(
            group_metrics(self.read("sentiment"))
        )

    def _is_done(self, step: str) -> bool:
        return self._storage.exists(self._record(step))

    def _record(self, step: str) -> str:
        return f"{self._folder}/status/{step}.json"
