"""Per-capture extraction outputs with durable completion markers.

An extraction run writes, for every capture it finishes, one parquet file
``<root>/flows/<family>/<sample>.parquet`` and then a marker
``<root>/done/<family>/<sample>.json``. Both are written under a temporary name and
renamed into place by the task that meters the capture, so a capture's output appears
whole or not at all, and its marker only after its data. A stopped run leaves captures
without markers; their files, whole or partial, are not part of the result and are
replaced when a later run finishes them. Captures with a marker are never recomputed.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandflow.operators.lookups import bounded_broadcast
from sandflow.schema import METERED_FLOW_COLUMNS, METERED_FLOW_SCHEMA, SAMPLE_KEY
from sandflow.session import ship_package
from sandflow.sources.files import filesystem_for, qualified

MARKER_SCHEMA = "family string, sample string, rows long, run string"


def _writer(root: str, run: str):
    def write(batches):
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        filesystem, base = filesystem_for(root)
        current = None
        pending: list = []
        finished = []

        def finish():
            if current is None:
                return
            family, sample = current
            table = pa.Table.from_batches(pending) if pending else None
            data = table.filter(pc.is_valid(table.column("flow_id"))) if table is not None else None
            rows = 0 if data is None else data.num_rows
            if rows:
                folder = f"{base}/flows/{family}"
                filesystem.create_dir(folder, recursive=True)
                tmp = f"{folder}/.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    pq.write_table(data, out)
                filesystem.move(tmp, f"{folder}/{sample}.parquet")
            folder = f"{base}/done/{family}"
            filesystem.create_dir(folder, recursive=True)
            tmp = f"{folder}/.{uuid.uuid4().hex}.tmp"
            marker = {"family": family, "sample": sample, "rows": rows, "run": run}
            with filesystem.open_output_stream(tmp) as out:
                out.write(json.dumps(marker).encode("utf-8"))
            filesystem.move(tmp, f"{folder}/{sample}.json")
            finished.append(marker)

        for batch in batches:
            fam = batch.column("family").to_pylist()
            smp = batch.column("sample").to_pylist()
            start = 0
            for i in range(batch.num_rows + 1):
                key = (fam[i], smp[i]) if i < batch.num_rows else None
                if i == batch.num_rows or key != current:
                    if i > start:
                        pending.append(batch.slice(start, i - start))
                    start = i
                    if i < batch.num_rows:
                        finish()
                        current = key
                        pending = []
        finish()
        if finished:
            yield pa.RecordBatch.from_pylist(finished, schema=pa.schema(
                [("family", pa.string()), ("sample", pa.string()), ("rows", pa.int64()), ("run", pa.string())]))

    return write


def write_capture_outputs(flows: DataFrame, captures: DataFrame, root: str) -> DataFrame:
    """Write the flows of each capture in ``captures`` (``family, sample``) and mark it done.

    A capture with no flows gets a marker with zero rows and no data file. Returns the
    markers written. A capture's flows meet in one task, which holds only that capture's
    flow records while it writes them.
    """
    run = uuid.uuid4().hex
    rows = captures.select(*SAMPLE_KEY).distinct().join(flows.select(*METERED_FLOW_COLUMNS), SAMPLE_KEY, "left")
    ordered = rows.repartition(*SAMPLE_KEY).sortWithinPartitions(*SAMPLE_KEY, "flow_id")
    ship_package(flows.sparkSession)
    return ordered.select(*METERED_FLOW_COLUMNS).mapInArrow(_writer(qualified(flows.sparkSession, root), run), MARKER_SCHEMA)


def completed_captures(spark: SparkSession, root: str) -> DataFrame:
    """The markers below ``root``: every capture whose output is complete."""
    from sandflow.sources.dataset import path_exists

    if not path_exists(spark, f"{root}/done"):
        return spark.createDataFrame([], MARKER_SCHEMA)
    return spark.read.schema(MARKER_SCHEMA).json(f"{root}/done/*/*.json")


def stored_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flows of the completed captures only; files of unfinished captures are left out."""
    from sandflow.sources.dataset import path_exists

    done = completed_captures(spark, root).where(F.col("rows") > 0).select(*SAMPLE_KEY)
    if not path_exists(spark, f"{root}/flows"):
        return spark.createDataFrame([], METERED_FLOW_SCHEMA)
    files = spark.read.schema(METERED_FLOW_SCHEMA).parquet(f"{root}/flows/*/*.parquet")
    return files.join(bounded_broadcast(done), SAMPLE_KEY, "left_semi").select(*METERED_FLOW_COLUMNS)
