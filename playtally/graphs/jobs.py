"""Job entry points that run the graph analyses on the tables in ``source``."""

from pyspark.sql import DataFrame, SparkSession

from playtally.graphs.artist_groups import (
    resolve_canonical_names,
    cluster_artists_by_shared_titles,
)
from playtally.graphs.flow import compute_title_pagerank
from playtally.graphs.genre_inference import infer_genres
from playtally.graphs.similarity import find_similar_artists, find_similar_listeners
from playtally.sources.tables import PLAYS_AND_CATALOG, read_table, read_tables


def similar_artists(spark: SparkSession, source: str) -> DataFrame:
    """Find each artist's ten most similar artists by audience overlap, requiring at least five shared listeners."""
    return find_similar_artists(**read_tables(spark, source, "user_replays", "songs"))


def similar_listeners(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of accounts that play nearly the same titles, such as duplicates or streaming fraud rings."""
    return find_similar_listeners(read_table(spark, source, "user_replays"))


def shared_title_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster artists whose plays are conflated when the title is used as the join key."""
    return cluster_artists_by_shared_titles(read_table(spark, source, "songs"))


def resolve_artist_names(spark: SparkSession, source: str) -> DataFrame:
    """Map every spelling of an artist name to its canonical name."""
    return resolve_canonical_names(**read_tables(spark, source, "songs", "artists"))


def song_flow_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each title's PageRank over the transitions between titles."""
    return compute_title_pagerank(read_table(spark, source, "user_replays"))


def propagate_missing_genres(spark: SparkSession, source: str) -> DataFrame:
    """Infer a genre for each unlabelled artist from its listeners' other plays."""
    return infer_genres(**read_tables(spark, source, *PLAYS_AND_CATALOG))
