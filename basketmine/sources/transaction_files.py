"""Folders of transaction text files as a Spark source of their own.

    register(spark)
    spark.read.format("transaction_files").option("delimiter", ";").load("/data/drops")

gives one row for each line, blank ones included: the file's name inside the
folder, the line's number and its items. Each file is read by a task of its
own, large ones by several. A part of a file numbers its lines by counting the
line ends before it, so files are cut in ``PARTS`` at most.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FORMAT = "transaction_files"
#: Files up to this size are read whole.
PART_BYTES = 256 << 20
#: The most parts of one file; each reads what lies before it once more, if only to count lines.
PARTS = 8


def _build(name: str, part_bytes: int, most_parts: int):
    """The source's class; made inside a function, it is shipped to workers by value."""
    import re
    from dataclasses import dataclass

    import pyarrow as pa
    from pyarrow import fs
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    columns = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("items", pa.list_(pa.string()))])
    block, batch_lines = 1 << 20, 10_000

    @dataclass
    class Part(InputPartition):
        path: str
        name: str
        start: int
        end: int

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.folder = options["path"]
            self.delimiter = options.get("delimiter", " ")
            self.part_bytes = int(options.get("partBytes", part_bytes))
            re.compile(self.delimiter)

        def open_folder(self):
            # A path without a scheme is one on this machine or a mount.
            return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", self.folder))

        def partitions(self):
            store, root = self.open_folder()
            files = store.get_file_info(fs.FileSelector(root, recursive=True))
            parts = []
            for file in sorted((f for f in files if f.is_file), key=lambda f: f.path):
                inside = file.path[len(root.rstrip("/")) + 1:]
                # Like Spark's own sources, leave out marker and hidden files.
                if file.size and not any(step.startswith(("_", ".")) for step in inside.split("/")):
                    size = max(self.part_bytes, -(-file.size // most_parts))
                    parts += [Part(file.path, inside, at, min(at + size, file.size)) for at in range(0, file.size, size)]
            return parts

        def lines(self, part):
            """(number, bytes) of the lines that begin inside the part."""
            store, _ = self.open_folder()
            with store.open_input_file(part.path) as file:
                number, at, last = 1, 0, b"\n"
                while at < part.start:
                    data = file.read(min(block, part.start - at))
                    number, at, last = number + data.count(b"\n"), at + len(data), data[-1:]
                held, begins = [], at
                if last != b"\n":
                    # The line that the part begins in belongs to the part before.
                    held, begins, number = None, at, number + 1
                while data := file.read(block):
                    *whole, rest = data.split(b"\n")
                    for piece in whole:
                        at += len(piece) + 1
                        if held is not None:
                            yield number, b"".join([*held, piece])
                            number += 1
                        held, begins = [], at
                        if begins >= part.end:
                            return
                    at += len(rest)
                    if held is not None:
                        held.append(rest)
                if held and any(held):
                    yield number, b"".join(held)

        def read(self, partition):
            split = re.compile(self.delimiter).split
            numbers, items = [], []

            def batch():
                arrays = [pa.array([partition.name] * len(numbers), pa.string()), pa.array(numbers, pa.int64()), pa.array(items, columns[2].type)]
                return pa.RecordBatch.from_arrays(arrays, schema=columns)

            for number, line in self.lines(partition):
                numbers.append(number)
                items.append([t for t in split(line.decode("utf-8", "replace").removesuffix("\r")) if t])
                if len(numbers) == batch_lines:
                    yield batch()
                    numbers, items = [], []
            if numbers:
                yield batch()

    class TransactionFiles(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return "file_name string, line_no bigint, items array<string>"

        def reader(self, schema):
            return Reader(self.options)

    return TransactionFiles


def register(spark: SparkSession) -> None:
    """Make the ``transaction_files`` format known to the session.

    Options: ``delimiter``, a regular expression (one space unless given), and
    ``partBytes``, the size from which files are read in parts. Empty items are
    dropped; a blank line has an empty list. Lines end with a line feed, which a
    carriage return may precede.
    """
    spark.dataSource.register(_build(FORMAT, PART_BYTES, PARTS))
