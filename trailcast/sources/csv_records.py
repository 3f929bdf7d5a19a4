"""CSV files of any size as records, read by many tasks at once.

Spark splits text files between lines, but a quoted field can hold line
breaks, and then a part of a file begins in the middle of a record.  Counting
the quotes of each part tells which do.  Every part then joins up its own
records, and the few that are cut in two are put together afterwards.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.sources.store import Folder, list_files

#: A header is looked for in so many bytes at the start of a file.
HEADER_BYTES = 65_536
#: What a part of a file yields: whole records, the rest of an earlier part's last one, the start of its own last one, a header.
WHOLE, REST, OPEN, HEADER = 0, 1, 2, 3


def read_header(spark: SparkSession, path: str) -> tuple[tuple[str, ...], bool]:
    """Column names in the first record of a file, and whether its lines end with a carriage return."""
    folder, _, name = path.rpartition("/")
    text = Folder(spark, folder or ".").read_start(name, HEADER_BYTES).decode("utf-8-sig", "ignore")
    return tuple(next(csv.reader(text.splitlines(keepends=True)), ())), text.partition("\n")[0].endswith("\r")


def _join_lines(lines: pa.Array, inside: bool, first: int) -> tuple[list[int], list[str], bool]:
    """Join the lines of a part's next batch to records, the first of which has the kind ``first``.

    ``inside`` says whether the batch begins within quotes, and is returned for the next one.
    """
    ends = (int(inside) + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2 == 1
    continued = np.concatenate(([inside], ends[:-1]))
    texts = lines.to_pylist()
    if continued.any():
        cuts = sorted({0, *np.flatnonzero(~continued).tolist()})
        texts = ["\n".join(texts[a:b]) for a, b in zip(cuts, [*cuts[1:], len(texts)])]
    return [first] + [WHOLE] * (len(texts) - 1), texts, bool(ends[-1])


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, int]]:
    """Name and rows of each part of a file in a batch; the first columns name it."""
    def name(i: int) -> tuple:
        return tuple(batch.column(c)[i].as_py() for c in range(3))

    at = 0
    while at < batch.num_rows:
        end = batch.num_rows
        if name(at) != name(end - 1):
            same = pc.and_(pc.equal(batch.column(0), batch.column(0)[at]), pc.equal(batch.column(2), batch.column(2)[at]))
            end = at + pc.sum(same.slice(at)).as_py()
        yield name(at), at, end
        at = end


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``name`` of the file and text of every record (``record``) but the first of each file, which is its header."""
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_block_start").alias("block"), "value")
    odd = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("path", "block").agg(odd.alias("odd")).withColumn("quotes", F.coalesce(F.sum("odd").over(before), F.lit(0)))
    # one entry for each part that begins within quotes
    within = {(r["path"], r["block"]) for r in parts.where("quotes % 2 = 1").select("path", "block").collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, inside, first, held = None, False, WHOLE, None

        def out(kinds: list[int], texts: list[str]) -> pa.RecordBatch:
            columns = [pa.array([v] * len(texts), t) for v, t in zip(now, (pa.string(), pa.string(), pa.int64()))]
            return pa.RecordBatch.from_arrays([*columns, pa.array(kinds, pa.int32()), pa.array(texts, pa.string())], names)

        def last() -> pa.RecordBatch:
            return out([OPEN if inside and held[0] == WHOLE else held[0]], [held[1]])

        for batch in batches:
            for part, lo, hi in _parts(batch):
                if part != now:
                    if held:
                        yield last()
                    now, held, inside = part, None, (part[0], part[2]) in within
                    first = REST if inside else WHOLE if part[2] else HEADER
                kinds, texts, ends = _join_lines(batch.column(3).slice(lo, hi - lo), inside, first)
                if held and inside:  # these lines go on with the last record
                    kinds[0], texts[0] = held[0], f"{held[1]}\n{texts[0]}"
                elif held:
                    kinds, texts = [held[0], *kinds], [held[1], *texts]
                held, inside, first = (kinds[-1], texts[-1]), ends, WHOLE
                yield out(kinds[:-1], texts[:-1])
        if held:
            yield last()

    names = ["path", "name", "block", "kind", "record"]
    schema = "path string, name string, block long, kind int, record string"
    whole = lines.mapInArrow(run, schema).where(F.col("kind") == WHOLE).select("name", "record")
    if within:
        cut = lines.where(F.col("path").isin(sorted({p for p, _ in within}))).mapInArrow(run, schema).where(F.col("kind").isin(REST, OPEN))
        number = F.sum((F.col("kind") == OPEN).cast("int")).over(Window.partitionBy("path").orderBy("block", "kind"))
        pieces = cut.withColumn("number", number).groupBy("path", "name", "number").agg(
            F.array_sort(F.collect_list(F.struct("block", "kind", "record"))).alias("p"))
        whole = whole.unionByName(pieces.select("name", F.array_join("p.record", "\n").alias("record")))
    return whole


def read_columns(spark: SparkSession, paths: Sequence[str], required: Sequence[str], optional: Sequence[str] = (), what: str = "file") -> DataFrame:
    """Columns of headered CSV files as text, found by name in each file, plus ``source_file``.

    Files can have their columns in any order and further ones beside them.
    One error names all required columns that any file lacks; an optional
    column is null where it is absent.
    """
    files = defaultdict(list)
    for path in list_files(spark, paths):
        files[read_header(spark, path)].append(path)
    if missing := [c for c in required if any(c not in header for header, _ in files)]:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
    parts = []
    for (header, returns), same in files.items():
        record = F.regexp_replace("record", "\r\\z", "") if returns else F.col("record")
        fields = F.from_csv(record, ", ".join(f"c{i} string" for i in range(len(header))), {"escape": '"', "multiLine": "true", "mode": "FAILFAST"})
        columns = [F.col(f"f.c{header.index(c)}").alias(c) if c in header else F.lit(None).cast("string").alias(c) for c in [*required, *optional]]
        parts.append(read_records(spark, same).select(F.col("name").alias("source_file"), fields.alias("f")).select("source_file", *columns))
    return reduce(DataFrame.unionByName, parts)
