"""Cluster artist names that joins on display name either conflate or fail to match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.predicates import all_not_null
from playtally.functions.text import fold
from playtally.operators.components import add_connected_components
from playtally.operators.identifiers import add_unique_ids
from playtally.operators.near_spellings import find_one_edit_pairs
from playtally.operators.skew import skew_join
from playtally.reports.catalog import get_title_artists
from playtally.workspace import materialize


def cluster_artists_by_shared_titles(songs: DataFrame) -> DataFrame:
    """Group artists into connected components by shared titles, naming each after the artist that sorts first.

    Linking each of a title's artists to the one that sorts first connects them without generating all pairs.
    """
    credits = get_title_artists(songs)
    title_stats = credits.groupBy("song_title").agg(
        F.min("artist_name").alias("first"), F.count("*").alias("artists")
    )
    edges = skew_join(
        credits, title_stats.filter(F.col("artists") > 1), "song_title", profile=songs
    )
    names = songs.filter(all_not_null("artist_name")).select("artist_name").distinct()
    clustered = add_connected_components(
        names, "artist_name", edges.select("artist_name", "first")
    )
    return _with_component_stats(
        clustered,
        F.min("artist_name").alias("cluster_name"),
        F.count("*").alias("cluster_size"),
    )


def resolve_canonical_names(
    songs: DataFrame, artists: DataFrame, min_typo_length: int = 8
) -> DataFrame:
    """Map each spelling of an artist name to its most frequent variant.

    Names match if they are equal after folding case and accents and trimming spaces. Normalized names one edit
    apart also match if both reach ``min_typo_length``, which guards against false positives. Matching is transitive.
    """
    mentions = songs.select("artist_name").unionByName(artists.select("artist_name"))
    names = mentions.filter(all_not_null("artist_name")).groupBy("artist_name").count()
    names = materialize(
        names.withColumn("text", F.trim(fold(F.col("artist_name")))), "names"
    )
    normalized = add_unique_ids(names.select("text").distinct())
    clustered = add_connected_components(
        skew_join(names, normalized, "text"),
        "id",
        find_one_edit_pairs(normalized, min_typo_length),
    )
    most_frequent = F.min(F.struct(-F.col("count"), "artist_name"))["artist_name"]
    return _with_component_stats(
        clustered,
        most_frequent.alias("canonical_name"),
        F.count("*").alias("spellings"),
    )


def _with_component_stats(names: DataFrame, *agg_exprs: Column) -> DataFrame:
    component_stats = names.groupBy("component").agg(*agg_exprs)
    return skew_join(
        names.select("artist_name", "component"), component_stats, "component"
    ).drop("component")
