"""Feeding a stored table to a streaming job a piece at a time, for backfills and for trying a job on history."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ladderworks.operators.skew import draw_sample
from ladderworks.session import streaming_session, task_count
from ladderworks.sources.files import Folder
from ladderworks.sources.tables import ROWS_PER_TASK, read_table_stream

# A larger table is cut into more pieces, which bounds the size of a batch and of the state that it leaves.
MIN_CHUNKS = 3
# The interval of a job that is fed by a replay: each batch follows the last at once.
ZERO_INTERVAL = "0 seconds"
_ALL_FILES = 2**31 - 1
_SAMPLES_PER_CHUNK = 200
_MIN_ROWS_PER_FILE = 5_000
# Readers pass over a folder whose name starts with an underscore.
_STAGING_FOLDER = "_waiting"


def _chunk_boundaries(
    rows: DataFrame, order: str, pieces: int | None, total: int
) -> list[Column]:
    """The last value of each piece but the final one."""
    pieces = pieces or max(
        total // (task_count(rows.sparkSession) * ROWS_PER_TASK), MIN_CHUNKS
    )
    is_time = dict(rows.dtypes)[order] == "timestamp"
    sample = draw_sample(
        rows.select(F.unix_micros(order) if is_time else order),
        _SAMPLES_PER_CHUNK * pieces,
        total,
    )
    numbers = sorted(number for (number,) in sample) or [0]
    cuts = [F.lit(numbers[len(numbers) * step // pieces]) for step in range(1, pieces)]
    return list(map(F.timestamp_micros, cuts)) if is_time else cuts


def chunk_filters(
    rows: DataFrame, order: str, pieces: int | None, total: int
) -> list[Column]:
    """Consecutive ranges of a non-null integer or timestamp column, of about equal size. Each row is in just one."""
    position = F.col(order)
    cuts = _chunk_boundaries(rows, order, pieces, total)
    if not cuts:
        return [F.lit(True)]
    between = [(position > low) & (position <= high) for low, high in pairwise(cuts)]
    return [position <= cuts[0], *between, position > cuts[-1]]


class ReplayTable:
    """A table that lands in a new folder in the pieces of ``piece_filters``.

    All pieces are written out of sight in one pass, and landing one is a rename.
    """

    def __init__(
        self, rows: DataFrame, order: str, folder: str, pieces: int | None = None
    ):
        total = rows.count()
        filters = chunk_filters(rows, order, pieces, total)
        self.pieces = len(filters)
        self.session = streaming_session(rows.sparkSession, total)
        self._folder = Folder(rows.sparkSession, folder)
        self.lands_at_once = self._folder.renames_at_once()
        self._schema = rows.schema.toDDL()
        piece_no = F.coalesce(
            *(F.when(in_piece, number) for number, in_piece in enumerate(filters))
        )
        # A piece lands as enough files to occupy the cluster, even if it came from a single one.
        rows_per_file = max(
            total // (self.pieces * task_count(rows.sparkSession)) + 1,
            _MIN_ROWS_PER_FILE,
        )
        writer = rows.withColumn("piece_no", piece_no).write.partitionBy("piece_no")
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            self._folder / _STAGING_FOLDER
        )

    def stream(self) -> DataFrame:
        """The rows as they land. The files of a piece are in no order, so a batch takes all of them."""
        return read_table_stream(
            self.session, self._folder.path, self._schema, _ALL_FILES
        )

    def batches(self) -> Iterator[DataFrame]:
        """The pieces that have rows, for a batch job. Each is read from its own files."""
        for piece_no in range(self.pieces):
            self.land(piece_no)
            if self._folder.has(landed := f"piece-{piece_no}"):
                yield self.session.read.schema(self._schema).parquet(
                    self._folder / landed
                )

    def land(self, piece_no: int) -> None:
        """Bring one piece into view. A piece without rows has no folder."""
        if self._folder.has(waiting := f"{_STAGING_FOLDER}/piece_no={piece_no}"):
            self._folder.rename(waiting, f"piece-{piece_no}")


def _publish_chunk(tables: Sequence[ReplayTable], piece_no: int) -> None:
    for table in tables:
        table.land(piece_no)


def _drain(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        # The first wait can be ended by a look at the folder that began before the piece landed.
        query.processAllAvailable()
        query.processAllAvailable()


def replay(
    tables: Sequence[ReplayTable], *starts: Callable[[], StreamingQuery]
) -> None:
    """Land the tables piece by piece, each once the queries have processed the one before.

    The queries are stopped midway and resumed from their checkpoints, and a piece lands while they are down. Where
    they could see half a piece, they are down while any piece lands. All tables need the same number of pieces.
    """
    (pieces,) = {table.pieces for table in tables}
    pieces_per_run = (
        -(-pieces // 2) if all(table.lands_at_once for table in tables) else 1
    )
    for first, *others in batched(range(pieces), pieces_per_run):
        _publish_chunk(tables, first)
        with ExitStack() as running:
            queries = []
            for start in starts:
                queries.append(start())
                running.callback(queries[-1].stop)
            _drain(queries)
            for piece_no in others:
                _publish_chunk(tables, piece_no)
                _drain(queries)
