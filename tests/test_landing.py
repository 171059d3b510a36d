"""Landing merges and streams, checked against a plain batch computation."""

import datetime
import glob
import os
import shutil
import tempfile
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from behaviorhour import queries
from behaviorhour.operators import rollups
from behaviorhour.operators.audits import late_publish_changes
from behaviorhour.streaming.landing import LandingSinks, run_landing_stream
from helpers import landing_frame

T0 = datetime.datetime(2026, 3, 1, 1, 0, tzinfo=datetime.timezone.utc)


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


# Made-up deliveries: a correction, a byte-identical repeat, a malformed code,
# a tie at the latest arrival broken by text, and a row moved to another hour.
DELIVERIES = [
    ("r1", "u1", None, "1", None, "a1", "2026-03-01 00:10:00", at(0), 4),
    ("r1", "u1", None, "1", None, "a1", "2026-03-01 00:10:00", at(0), 4),
    ("r1", "u1", "0", None, None, "a1", "2026-03-01 00:10:00", at(30), 6),
    ("r2", "u2", None, " 1", None, "a1", "2026-03-01 00:20:00", at(5), 4),
    ("r3", "u3", None, "1", None, "a2", "2026-03-01 00:30:00", at(5), 4),
    ("r3", "u3", None, "1", None, "a2", "2026-03-01 00:31:00", at(5), 4),
    ("r4", "u1", None, "1", None, "a1", "2026-03-01 00:40:00", at(1), 4),
    ("r4", "u1", None, "1", None, "a1", "2026-03-01 02:40:00", at(200), 17),
    ("r5", None, None, "1", None, "a3", "2026-03-01 00:50:00", at(2), 4),
]


STREAMED = [d for d in DELIVERIES if d[0] != "r3"]
PATTERN = "part-*.parquet"


def _land(deliveries, path):
    """Writes deliveries as one Parquet file."""
    folder = tempfile.mkdtemp(prefix="delivery-") + "/files"
    deliveries.coalesce(1).write.parquet(folder)
    os.replace(glob.glob(f"{folder}/part-*.parquet")[0], path)


def _stream_case(spark, deliveries, batches, sinks_class=LandingSinks, **kwargs):
    """Writes deliveries as several landing files, to be streamed one file per batch."""
    folder = tempfile.mkdtemp(prefix="landing-")
    df = landing_frame(spark, deliveries)
    for i, part in enumerate(batches):
        _land(df.where(F.col("batch_id").isin(part)), f"{folder}/part-{i:03d}.parquet")
    sinks = sinks_class(tempfile.mkdtemp(prefix="results-"), rollups=True, quarantine=True, **kwargs)
    sinks.initialize(spark)
    return folder, sinks, tempfile.mkdtemp(prefix="checkpoint-"), df


def test_redelivered_rejects_are_stored_once(spark):
    again = [("r2", "u2", None, " 1", None, "a1", "2026-03-01 00:20:00", at(5), 4)]
    folder, sinks, checkpoint, _ = _stream_case(spark, STREAMED + again, [[4], [6], [4]])
    run_landing_stream(spark, folder, sinks, checkpoint, files_per_batch=1, file_pattern=PATTERN)
    assert sinks.rejected(spark).where("rowkey = 'r2'").count() == 1


@dataclass
class StoppingSinks(LandingSinks):
    """Fails once right after ``stop``, a (part, batch), is written; ``lose`` also removes what was written."""

    stop: tuple | None = None
    lose: bool = False

    def _write(self, rows, part, batch):
        super()._write(rows, part, batch)
        if (part, batch) == self.stop:
            self.stop = None
            if self.lose:
                shutil.rmtree(f"{self.folder}/{part}/batch={batch}")
            raise RuntimeError("stopped")
