"""Reading large CSV files in many tasks, quoted line breaks included.

A line break ends a record only outside quotes, so a task that starts in the
middle of a file cannot tell by itself where records begin. The files are
therefore read twice:

1. Every split reports how it would end, and how many records begin in it, if
   it began outside quotes and if it began inside. The reports of a file, taken
   in order, tell how each split really begins.
2. Every split gives out the records that begin in it.

A record that runs over the end of its split needs the first lines of the next
ones. These are fetched in between, for such splits only. Records are never
shuffled. The driver holds one short report per split (128 MB by default).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

#: What names a split: its file, first byte and length.
SPLIT = ("file_uri", "start", "length")
#: The rest of a quoted cell, with its closing quote; doubled quotes stand for one.
REST_OF_CELL = re.compile(r'(?:[^"]++|"")*+"')
RECORDS_PER_BATCH = 10_000


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted cell is open at the end of a line that begins inside one or not.

    A quote opens a cell only as its first character: inch marks don't.
    """
    at = 0
    if not inside and line.startswith('"'):
        at, inside = 1, True
    while True:
        if inside:
            rest = REST_OF_CELL.match(line, at)
            if rest is None:
                return True
            at = rest.end()
        comma = line.find(',"', at)
        if comma < 0:
            return False
        at, inside = comma + 2, True


def lines_of_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, list[str]]]:
    """(split, lines) in file order; the lines of a split may come in several parts."""
    for batch in batches:
        names = zip(*(batch.column(name).to_pylist() for name in SPLIT))
        for split, rows in groupby(zip(names, batch.column("value").to_pylist()), key=lambda row: row[0]):
            yield split, [line.removesuffix("\r") for _, line in rows]


def report_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split, for a start outside and inside quotes: whether it ends inside, and the records that begin in it."""
    reports: dict[tuple, tuple[list[bool], list[int]]] = {}
    for split, lines in lines_of_splits(batches):
        inside, records = reports.setdefault(split, ([False, True], [0, 0]))
        for line in lines:
            for way in (0, 1):
                # Empty lines between records are none.
                records[way] += bool(line) and not inside[way]
                if '"' in line:
                    inside[way] = ends_inside(line, inside[way])
    rows = [
        dict(zip(SPLIT, split), open_0=inside[0], open_1=inside[1], records_0=records[0], records_1=records[1])
        for split, (inside, records) in reports.items()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


@dataclass
class SplitStart:
    """How a split begins: inside quotes or not, after how many records, and what its last record lacks."""

    inside: bool
    records_before: int
    rest: str = ""


def split_starts(reports: list) -> dict[tuple, SplitStart]:
    """The start of every split, from the reports of all splits."""
    starts: dict[tuple, SplitStart] = {}
    for _, splits in groupby(sorted(reports, key=lambda r: (r.file_uri, r.start)), key=lambda r: r.file_uri):
        inside, records = False, 0
        for r in splits:
            starts[(r.file_uri, r.start, r.length)] = SplitStart(inside, records)
            records += r.records_1 if inside else r.records_0
            inside = r.open_1 if inside else r.open_0
    return starts


def opening_lines(begin_inside: set[tuple]) -> Callable:
    """The lines of the given splits that belong to a record of an earlier split."""

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[tuple, list[str]] = {}
        closed: set[tuple] = set()
        for split, lines in lines_of_splits(batches):
            if split not in begin_inside or split in closed:
                continue
            for line in lines:
                texts.setdefault(split, []).append(line)
                if '"' in line and not ends_inside(line, True):
                    closed.add(split)
                    break
        rows = [dict(zip(SPLIT, split), text="\n".join(lines), closed=split in closed) for split, lines in texts.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return pick


def add_rests(starts: dict[tuple, SplitStart], openings: list) -> None:
    """Give every split whose last record goes on the lines that complete it."""
    texts = {(r.file_uri, r.start, r.length): r for r in openings}
    ordered = sorted(starts)
    rest = ""
    # From the end of each file backwards: a split without a closing quote passes on what follows it.
    for split, following in zip(reversed(ordered), [None, *reversed(ordered)]):
        if following is None or following[0] != split[0] or following not in texts:
            rest = ""
        else:
            found = texts[following]
            rest = "\n" + found.text + ("" if found.closed else rest)
        starts[split].rest = rest


def records_of_splits(starts: dict[tuple, SplitStart]) -> Callable:
    """(file_uri, row_id, raw) of every record that begins in a split."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[str, int, str]] = []
        current, start, number = None, None, 0
        inside, record = False, None  # `record` holds the lines of an open record that began in this split

        def as_batch() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*done), (pa.string(), pa.int64(), pa.string()))]
            return pa.RecordBatch.from_arrays(columns, ["file_uri", "row_id", "raw"])

        def close(rest: str = "") -> None:
            nonlocal number, record
            done.append((current[0], number, "\n".join(record) + rest))
            number, record = number + 1, None

        for split, lines in lines_of_splits(batches):
            if split != current:
                if record:
                    close(start.rest)
                if split not in starts:
                    raise RuntimeError(f"{split[0]} was split differently when it was read again; start the load again")
                current, start = split, starts[split]
                number, inside = start.records_before, start.inside
            for line in lines:
                if record:
                    record.append(line)
                elif not inside and line:
                    record = [line]
                if '"' in line:
                    inside = ends_inside(line, inside)
                if record and not inside:
                    close()
            if len(done) >= RECORDS_PER_BATCH:
                yield as_batch()
                done.clear()
        if record:
            close(start.rest)
        if done:
            yield as_batch()

    return read


def read_records(lines: DataFrame) -> DataFrame:
    """file_uri, row_id (from 0 within a file) and raw text of every CSV record.

    `lines` are the lines of the files as Spark's text source reads them with
    '\\n' as line end: file_uri, start and length of the split, and value.
    Line ends may also be '\\r\\n'; within a record they become '\\n'. A quote
    left open at the end of a file makes the rest of the file one record.
    """
    key = "file_uri string, start long, length long"
    reports = lines.mapInArrow(report_splits, f"{key}, open_0 boolean, open_1 boolean, records_0 long, records_1 long").collect()
    starts = split_starts(reports)
    begin_inside = {split for split, start in starts.items() if start.inside}
    if begin_inside:
        add_rests(starts, lines.mapInArrow(opening_lines(begin_inside), f"{key}, text string, closed boolean").collect())
    return lines.mapInArrow(records_of_splits(starts), "file_uri string, row_id long, raw string")
