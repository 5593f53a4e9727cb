"""Size thresholds at which operators switch physical strategy. No threshold ever drops or samples rows.

Each can be set per session, for example ``--conf spark.flickfactor.broadcastBytes=268435456``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntConfig:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured size of the broadcast side of a join.
MAX_BROADCAST_BYTES = IntConfig("spark.flickfactor.broadcastBytes", 64 << 20)

# Maximum rows per key sent to a single task. Hot keys above this are split across tasks.
MAX_ROWS_PER_KEY = IntConfig("spark.flickfactor.rowsPerKey", 500_000)

# Target number of output rows per task in a fan-out join.
PAIRS_PER_TASK = IntConfig("spark.flickfactor.pairsPerTask", 2_000_000)

# Sparse vector search switches from a row join to block multiplication above this many potential products.
MAX_JOINED_PRODUCTS = IntConfig("spark.flickfactor.joinedProducts", 4_000_000)

# Number of ratings or sparse vector entries per block. A task holds a block in memory.
ENTRIES_PER_BLOCK = IntConfig("spark.flickfactor.entriesPerBlock", 4_000_000)

# Maximum ratings a task lays out as one group during fitting, and roughly the maximum vectors a task receives.
RATINGS_PER_GROUP = IntConfig("spark.flickfactor.ratingsPerGroup", 16_000_000)

# Terms that occur in more movies than this are searched using score bounds instead of an exhaustive join.
MAX_RARE_TERM_MOVIES = IntConfig("spark.flickfactor.rareTermMovies", 512)

# For users with more movies than this, movies are compared using score bounds instead of exhaustively.
MAX_MOVIES_PER_USER = IntConfig("spark.flickfactor.moviesPerUser", 4096)

# Groups of identical vectors larger than this are searched using a few representatives.
COPIES_PER_GROUP = IntConfig("spark.flickfactor.copiesPerGroup", 512)

# Maximum factor vectors broadcast in a search (6 MB at rank 10). The rest are searched block by block.
MAX_BROADCAST_VECTORS = IntConfig("spark.flickfactor.broadcastVectors", 65_536)

# Number of factor vectors per block, and of queries run against a block in one task.
VECTORS_PER_BLOCK = IntConfig("spark.flickfactor.vectorsPerBlock", 16_384)

# Maximum tasks per stage. Beyond this, scheduling would be the bottleneck, so tasks get larger instead.
TASKS_PER_STAGE = IntConfig("spark.flickfactor.tasksPerStage", 200_000)


def estimate_task_count(df: DataFrame, n_pairs: float) -> int:
    """Estimate the number of tasks to use for producing ``n_pairs`` rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(parallelism, math.ceil(n_pairs / PAIRS_PER_TASK.of(df))),
        TASKS_PER_STAGE.of(df),
    )
