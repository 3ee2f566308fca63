"""PageRank over the graph of title-to-title transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.analytics.sessions import ordered_plays, transitions
from playtally.operators.identifiers import build_key_encoder
from playtally.operators.pagerank import pagerank
from playtally.operators.partitioning import tasks_sized_for
from playtally.workspace import materialize


def compute_title_pagerank(user_replays: DataFrame) -> DataFrame:
    """Compute the PageRank of every title, treating each transition from one title to the next as an edge."""
    with tasks_sized_for(user_replays):
        titles = materialize(
            ordered_plays(user_replays).select("song_title").distinct(), "titles"
        )
        encode_key = build_key_encoder(titles)
        nodes = titles.withColumn("node", encode_key("song_title"))
        edges = materialize(
            transitions(user_replays, encode_key).toDF("node", "target", "weight"),
            "transitions",
        )
        return nodes.join(pagerank(nodes.select("node"), edges), "node").drop("node")
