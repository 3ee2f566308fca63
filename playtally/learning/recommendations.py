"""Recommend unheard titles using a mixture model of listener preferences.

The model assumes a listener chooses a candidate pool (``shelf``), which is an artist, a genre or the whole
catalog, and then a title from it in proportion to the title's listener count. Pool affinities are learned from
play history. A title's score is its probability via its most likely pool. Plays do not record the artist, so a
title shared by several artists cannot be attributed to any of them and belongs only to the catalog pool.

The top-N results are exact without scoring the whole catalog for each listener: pools are sorted once, and each
is scanned only as deep as a title could still reach the listener's top N. Listeners and titles use integer ids
until ranking is complete, which keeps shuffled rows small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import zero_if_null
from playtally.functions.predicates import all_not_null
from playtally.operators.identifiers import build_key_encoder, add_unique_ids
from playtally.operators.ranking import add_running_total, take_top_n_per_group
from playtally.operators.skew import skew_join
from playtally.reports.catalog import get_primary_genres
from playtally.workspace import materialize

# Id of the pool that contains every title. Other pool ids are a hash of the pool's type and name.
_CATALOG = 0

# Shrinkage prior that discounts incidental listens: a pool's interactions get half weight at this count.
_PRIOR_PICKS = 3

# Page size of the candidate index, so the join needs one listener row per page instead of one per title.
_POSITIONS_PER_PAGE = 64

# Listeners with more plays than this have their titles ranked across several salt buckets.
_PLAYS_PER_PIECE = 200_000


class Recommender:
    """Recommender fitted on play history. Every ``history`` row must have a listener and a title."""

    def __init__(
        self, history: DataFrame, songs: DataFrame, artists: DataFrame, places: int = 10
    ):
        self.places = places
        num_buckets = F.ceil(F.count("*") / _PLAYS_PER_PIECE).alias("pieces")
        self.listeners = add_unique_ids(
            history.groupBy("user_email").agg(num_buckets), "listener"
        )
        # Assign title ids in lexicographic order, so breaking ties by id is the same as breaking them by title.
        titles = materialize(history.select("song_title").distinct(), "heard-titles")
        self.titles = materialize(
            add_running_total(titles, ["song_title"], F.lit(1), "title"),
            "title-numbers",
        )
        self.heard = materialize(
            _build_interactions(history, self.listeners, self.titles), "heard"
        )
        self.stock = materialize(
            _build_candidate_index(self.heard, self.titles, songs, artists), "stock"
        )
        self.tastes = materialize(
            _compute_listener_affinities(self.heard, self.stock, places), "tastes"
        )
        entries = F.collect_list(F.struct("position", "title", "demand")).alias(
            "entries"
        )
        self.pages = materialize(
            self.stock.groupBy(_page(F.col("position")).alias("page")).agg(entries),
            "pages",
        )

    def recommend(self) -> DataFrame:
        """Return the highest-scoring unheard titles for each listener."""
        return self._best_new_titles(self.tastes)

    def baseline(self) -> DataFrame:
        """Return the most popular unheard titles for each listener."""
        return self._best_new_titles(self.tastes.filter("is_catalog"))

    def _best_new_titles(self, affinities: DataFrame) -> DataFrame:
        thresholds = affinities.groupBy("listener").agg(
            F.max("assured").alias("bar"), F.max("picks").alias("titles")
        )
        eligible = skew_join(affinities, thresholds, "listener").filter(
            F.col("lift") * F.col("top") >= F.col("bar")
        )

        # A pool's n-th title has at most 1/n of its total demand, which bounds the depth that can meet the threshold.
        max_depth = F.ceil(F.try_divide(F.col("lift") * F.col("total"), "bar"))
        page_requests = _explode_pages(
            eligible.withColumn("last", F.least("last", F.col("first") + max_depth))
        )
        page_requests = page_requests.select(
            "listener", "pieces", "page", "first", "last", "lift", "bar", "titles"
        )

        raw_score = F.col("lift") * F.col("demand")
        scored = (
            skew_join(
                page_requests, self.pages, "page", profile=_explode_pages(affinities)
            )
            .select("*", F.inline("entries"))
            .filter(
                F.col("position").between(F.col("first"), F.col("last"))
                & (raw_score >= F.col("bar"))
            )
            .select(
                "listener",
                "pieces",
                "title",
                (raw_score / F.col("titles")).alias("score"),
            )
        )
        # A null score marks an already heard title. Most rows of a bucket are dropped locally after the shuffle.
        combined = scored.unionByName(self.heard, allowMissingColumns=True)
        unheard = (
            combined.select(
                "listener", F.pmod("title", "pieces").alias("piece"), "title", "score"
            )
            .repartition("listener", "piece")
            .groupBy("listener", "piece", "title")
            .agg(
                F.max("score").alias("score"),
                F.bool_and(F.isnotnull("score")).alias("is_new"),
            )
            .filter("is_new")
            .select("listener", "title", "score")
        )
        top_n = materialize(
            take_top_n_per_group(
                unheard, ["listener"], [F.desc("score"), "title"], self.places
            ),
            "lists",
        )
        recommendations = skew_join(top_n, self.titles, "title").join(
            self.listeners, "listener"
        )
        return recommendations.select("user_email", "place", "song_title", "score")


def count_recommendation_hits(
    recommendations: DataFrame, later_plays: DataFrame
) -> int:
    """Count the recommendations that the listener later played."""
    played = later_plays.select("user_email", "song_title").distinct()
    return recommendations.join(
        played, ["user_email", "song_title"], "left_semi"
    ).count()


def _build_interactions(
    history: DataFrame, listeners: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return distinct (``listener``, ``title``) id pairs with the listener's salt bucket count, ``pieces``."""
    encoded_key = build_key_encoder(listeners.select("user_email"))("user_email").alias(
        "code"
    )
    plays = history.select(encoded_key, "song_title")
    with_title_ids = skew_join(plays, titles, "song_title").drop("song_title")
    interactions = skew_join(
        with_title_ids,
        listeners.select(encoded_key, "listener", "pieces"),
        "code",
        profile=plays,
    )
    return interactions.select("listener", "pieces", "title").distinct()


def _build_candidate_index(
    interactions: DataFrame, title_ids: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Index the played titles of each pool. ``position`` is global, ordered by pool and descending ``demand``."""
    sole_artist = F.when(
        F.min("artist_name") == F.max("artist_name"), F.min("artist_name")
    )
    credits = (
        songs.groupBy("song_title")
        .agg(sole_artist.alias("artist_name"))
        .filter(all_not_null("artist_name"))
    )
    metadata = skew_join(
        credits, get_primary_genres(artists), "artist_name", "left", profile=songs
    )
    listener_counts = interactions.groupBy("title").agg(F.count("*").alias("demand"))
    titles = (
        listener_counts.join(title_ids, "title")
        .join(metadata, "song_title", "left")
        .drop("song_title")
    )

    pool_ids = [
        F.when(F.isnotnull(column), F.xxhash64(F.lit(column), column))
        for column in ("artist_name", "genre")
    ]
    pool_id = F.explode(F.array_compact(F.array(F.lit(_CATALOG), *pool_ids)))
    candidates = materialize(titles, "titles").select(
        pool_id.alias("shelf"), "title", "demand"
    )
    return add_running_total(
        candidates, ["shelf", F.desc("demand"), "title"], F.lit(1), "position"
    )


def _compute_listener_affinities(
    interactions: DataFrame, candidates: DataFrame, places: int
) -> DataFrame:
    """Return one row per listener and pool they played from. A title's raw score is ``lift`` times its demand.

    Positions ``first`` to ``last`` contain the pool's top unheard titles, wherever the listener's heard titles
    (counted in ``picks``) rank. If there are enough to fill the top N, ``assured`` is a lower bound on their raw
    scores; otherwise it is 0.
    """
    pools = candidates.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("end"),
        F.max("demand").alias("top"),
        F.sum("demand").alias("total"),
    )
    # From here on, key each pool by its first position, which takes fewer bytes than its hash.
    pools = materialize(
        pools.withColumn("is_catalog", F.col("shelf") == _CATALOG), "shelves"
    )
    title_pools = skew_join(
        candidates.select("title", "shelf"), pools.select("shelf", "first"), "shelf"
    ).drop("shelf")
    counts = (
        skew_join(interactions, title_pools, "title")
        .groupBy("listener", "pieces", "first")
        .agg(F.count("*").alias("picks"))
    )
    heard_count = F.col("picks")
    cutoff_position = F.col("first") + heard_count + places - 1
    discounted_count = heard_count * heard_count / (heard_count + _PRIOR_PICKS)
    affinities = skew_join(
        materialize(counts, "picks"), pools.drop("shelf"), "first"
    ).withColumns(
        {
            "lift": discounted_count / F.col("total"),
            "last": F.least(cutoff_position, "end"),
        }
    )
    with_last_demand = skew_join(
        affinities, candidates.select(F.col("position").alias("last"), "demand"), "last"
    )
    lower_bound = zero_if_null(
        F.when(cutoff_position <= F.col("end"), F.col("lift") * F.col("demand"))
    )
    return with_last_demand.withColumn("assured", lower_bound).drop("end", "demand")


def _page(position: Column) -> Column:
    return F.floor(position / _POSITIONS_PER_PAGE)


def _explode_pages(affinities: DataFrame) -> DataFrame:
    return affinities.withColumn(
        "page", F.explode(F.sequence(_page(F.col("first")), _page(F.col("last"))))
    )
