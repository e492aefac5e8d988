"""Input tables in a data directory, and an isolated output location for each query."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.operators.records import RATING_EVENT
from reelrank.session import get_work_dir
from reelrank.sources.models import ModelTables
from reelrank.sources.tables import Store, Table
from reelrank.streaming.recommendations import ServingTables
from reelrank.streaming.runner import StreamRunConfig

# Number of latent factors in the model stored in a data directory.
STORED_MODEL_RANK = 50


class DataFolder:
    """Input tables under ``data_dir`` and outputs under ``root`` (a new directory by default)."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        def get_table(name: str) -> Table:
            return Table(f"{data_dir}/{name}.parquet")

        self._spark = spark
        self.movie_lines = get_table("movie_lines")
        self.rating_lines = get_table("rating_lines")
        self.tag_lines = get_table("tag_lines")
        self.movies = get_table("movies")
        self.ratings = get_table("ratings")
        self.tags = get_table("movie_tags")
        self.log = get_table("app_logs")
        self.messages = get_table("rating_messages")
        self.recent_lists = get_table("recent_lists")
        self.neighbours = get_table("movie_neighbours")
        self.model = ModelTables(
            get_table("user_factors"), get_table("movie_factors"), STORED_MODEL_RANK
        )
        self.serving = ServingTables(self.neighbours, self.ratings, self.recent_lists)

        root = root or f"{get_work_dir(spark)}/query-{uuid.uuid4().hex}"
        self.output = Store(f"{root}/tables")
        self.search_export = Table(f"{root}/search_export", "json")
        self.payloads = Table(f"{root}/payloads")
        self.progress = f"{root}/progress"
        self.run = StreamRunConfig(f"{root}/checkpoints")

    def read_movies(self) -> DataFrame:
        """Read the stored movie catalogue."""
        return self.movies.read(self._spark, schemas.MOVIES)

    def read_ratings(self) -> DataFrame:
        """Read the stored ratings."""
        return self.ratings.read(self._spark, schemas.RATINGS)

    def read_tags(self) -> DataFrame:
        """Read the stored tags."""
        return self.tags.read(self._spark, schemas.TAGS)

    def read_neighbours(self) -> DataFrame:
        """Read the published neighbour lists."""
        return self.neighbours.read(self._spark, schemas.NEIGHBOUR_LISTS)

    def read_events(self) -> DataFrame:
        """Read the available rating messages as a batch and return the valid events."""
        return RATING_EVENT.well_formed(
            self.messages.read(self._spark, schemas.MESSAGES)
        )
