"""Jaccard similarity of artists by shared listeners, and of listeners by shared titles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.predicates import all_not_null
from playtally.operators.identifiers import build_key_encoder
from playtally.operators.overlap import find_nearest_sets
from playtally.operators.partitioning import tasks_sized_for
from playtally.operators.set_similarity import find_similar_sets
from playtally.operators.skew import skew_join
from playtally.reports.catalog import get_title_artists
from playtally.workspace import materialize


def find_similar_artists(
    user_replays: DataFrame, songs: DataFrame, places: int = 10, min_shared: int = 5
) -> DataFrame:
    """Return each artist's top ``places`` matches, ranked by the Jaccard similarity of their listener sets."""
    with tasks_sized_for(user_replays, songs):
        listens = _get_listener_title_pairs(user_replays)
        listener_id = build_key_encoder(listens.select("user_email"))(
            "user_email"
        ).alias("element")
        artist_listens = skew_join(
            listens.select(listener_id, "song_title"),
            get_title_artists(songs),
            "song_title",
        )
        audiences = artist_listens.select(
            F.col("artist_name").alias("owner"), "element"
        )
        nearest = find_nearest_sets(
            materialize(audiences.distinct(), "audiences"), places, min_shared
        )
    return nearest.toDF(
        "artist_name", "place", "similar_artist", "shared_listeners", "similarity"
    )


def find_similar_listeners(
    user_replays: DataFrame, threshold: Fraction = Fraction(1, 2), min_titles: int = 10
) -> DataFrame:
    """Return account pairs whose title sets meet the Jaccard ``threshold``. Small sets are excluded as unreliable."""
    title_sets = materialize(
        _get_listener_title_pairs(user_replays).toDF("owner", "element").distinct(),
        "title-sets",
    )
    return find_similar_sets(title_sets, threshold, min_titles).toDF(
        "user_a", "user_b", "shared_songs", "similarity"
    )


def _get_listener_title_pairs(user_replays: DataFrame) -> DataFrame:
    return user_replays.filter(all_not_null("user_email", "song_title")).select(
        "user_email", "song_title"
    )
