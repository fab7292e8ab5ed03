"""Song recommendations from a matrix factorization of the listening history.

A song's score is the dot product of the song and user vectors, which is bounded by the product of
their norms. Songs are therefore scored in blocks by descending norm, and a user is pruned once no
remaining song can enter their top k. The results are exact, and since few songs have large norms,
most users are pruned after the first few blocks.

Each block is partitioned into tiles, and users are hashed into buckets (the `team` column). A task
scores one tile for one bucket at a time, so its memory use is independent of song and user counts.
"""

import math
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spinlake.functions.times import utc_midnight
from spinlake.models.factors import factorize, norm
from spinlake.operators.numbering import Numbering
from spinlake.operators.ranking import with_global_row_number
from spinlake.session import shuffle_partitions
from spinlake.sources.events import listener_plays
from spinlake.storage.scratch import materialize

# Block size grows 4x per iteration, capped so that a block's song ids can still be broadcast.
FIRST_BLOCK = 4096
_MAX_BLOCK_SIZE = 262_144
TILE_SIZE = 16_384
TEAM_SIZE = 8192
_SCORES_PER_STEP = 4_000_000
# Scores are negated so that an ascending sort ranks the best first and breaks ties by lowest song id.
_SCORED_SONGS_TYPE = "array<struct<negated: double, song: bigint>>"


def recommend_songs(events: DataFrame, cutoff: date, size: int = 10) -> DataFrame:
    """Return each user's top `size` songs, excluding those they played before the cutoff."""
    training_plays = listener_plays(events).filter(
        F.col("start_time") < utc_midnight(cutoff)
    )
    play_counts = materialize(
        training_plays.groupBy("user_id", "song").count().dropna()
    )
    user_indexer = Numbering(play_counts, "user_id")
    song_indexer = Numbering(play_counts, "song")
    interactions = materialize(
        song_indexer.encode(user_indexer.encode(play_counts, "user_id"), "song")
    )
    user_factors, song_factors = factorize(interactions, dimensions=32, shrinkage=1.0)
    score = (-F.col("col.negated")).alias("score")
    recommendations = (
        top_unheard_songs(user_factors, song_factors, interactions, size)
        .select("user_id", F.posexplode("best"))
        .select("user_id", (F.col("pos") + 1).alias("rank"), "col.song", score)
    )
    return song_indexer.decode(user_indexer.decode(recommendations, "user_id"), "song")


def top_unheard_songs(
    user_factors: DataFrame, songs: DataFrame, interactions: DataFrame, size: int
) -> DataFrame:
    """Return the `best` songs per `user_id` from factors keyed by `id`, excluding `interactions`."""
    ranked_songs = with_global_row_number(
        songs.withColumn("norm", norm("vector")), [F.desc("norm"), "id"], "at"
    )
    pending = user_factors.toDF("user_id", "vector").withColumn(
        "best", F.array().cast(_SCORED_SONGS_TYPE)
    )
    completed, offset, block_size = [], 0, FIRST_BLOCK
    while n_users := pending.count():
        block = ranked_songs.filter(
            F.col("at").between(offset + 1, offset + block_size)
        )
        n_songs, min_norm = block.agg(F.count("*"), F.min("norm")).first()
        if not n_songs:
            break
        n_buckets = math.ceil(n_users / TEAM_SIZE)
        n_tiles = math.ceil(n_songs / TILE_SIZE)
        candidates = _score_block(
            pending, n_buckets, block, n_tiles, interactions, size
        )
        top_k = F.slice(F.sort_array(F.concat("best", "found")), 1, size).alias("best")
        merged = pending.join(candidates.hint("merge"), "user_id").select(
            "user_id", "vector", top_k
        )
        merged = materialize(merged)
        upper_bound = norm("vector") * min_norm
        is_final = F.coalesce(
            F.get("best", size - 1)["negated"] < -upper_bound, F.lit(False)
        )
        completed.append(merged.filter(is_final))
        pending = merged.filter(~is_final)
        offset = offset + block_size
        block_size = min(4 * block_size, _MAX_BLOCK_SIZE)
    return reduce(DataFrame.union, completed, pending).drop("vector")


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), -1).astype(float)


def _score_block(
    users: DataFrame,
    n_buckets: int,
    block: DataFrame,
    n_tiles: int,
    interactions: DataFrame,
    size: int,
) -> DataFrame:
    """Collect the top unplayed songs from each tile of a block into `found`, per `user_id`."""

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def group_by_bucket_and_tile(rows: DataFrame) -> GroupedData:
        n_partitions = min(
            shuffle_partitions(rows.sparkSession), 4 * n_buckets * n_tiles
        )
        return rows.repartition(n_partitions, "team", "tile").groupBy("team", "tile")

    tile = (F.col("at") % n_tiles).cast("int").alias("tile")
    songs = block.select(F.col("id").alias("song"), tile, "vector")
    played_songs = interactions.join(F.broadcast(songs.drop("vector")), "song").groupBy(
        "user_id", "tile"
    )
    played_songs = played_songs.agg(F.collect_list("song").alias("known"))
    user_tiles = (
        users.select("user_id", "vector", explode_range(n_tiles).alias("tile"))
        .join(played_songs.hint("merge"), ["user_id", "tile"], "left")
        .withColumn("team", F.pmod(F.hash("user_id"), F.lit(n_buckets)))
    )
    return (
        group_by_bucket_and_tile(user_tiles)
        .cogroup(
            group_by_bucket_and_tile(songs.withColumn("team", explode_range(n_buckets)))
        )
        .applyInArrow(
            lambda team, tile: _score_tile(team, tile, size),
            f"user_id bigint, found {_SCORED_SONGS_TYPE}",
        )
        .groupBy("user_id")
        .agg(F.flatten(F.collect_list("found")).alias("found"))
    )


def _score_tile(team: pa.Table, tile: pa.Table, size: int) -> pa.Table:
    """Return each user's top songs in a tile as `found`, excluding the played songs in `known`."""
    tile = tile.sort_by("song")
    song_ids = tile["song"].to_numpy()
    song_vectors = _to_matrix(tile)
    results = []
    batch_size = max(_SCORES_PER_STEP // len(song_ids), 1)
    k = min(size, len(song_ids))
    for batch in team.to_batches(batch_size):
        scores = _to_matrix(pa.Table.from_batches([batch])) @ song_vectors.T
        user_indices = np.repeat(
            np.arange(len(batch)), batch["known"].value_lengths().fill_null(0)
        )
        scores[user_indices, np.searchsorted(song_ids, batch["known"].flatten())] = (
            -np.inf
        )
        top_indices, top_scores = _pop_top_k(scores, k)
        is_unplayed = np.isfinite(top_scores)
        fields = [-top_scores[is_unplayed], song_ids[top_indices[is_unplayed]]]
        entries = pa.StructArray.from_arrays(fields, ["negated", "song"])
        results.append(
            pa.ListArray.from_arrays(
                np.append(0, is_unplayed.sum(axis=1).cumsum()), entries
            )
        )
    return pa.table({"user_id": team["user_id"], "found": pa.concat_arrays(results)})


def _pop_top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-k indices and values, breaking ties by lowest index. Mutates `scores`."""
    rows = np.arange(len(scores))
    indices = []
    values = []
    for _ in range(count):
        indices.append(scores.argmax(axis=1))
        values.append(scores[rows, indices[-1]])
        scores[rows, indices[-1]] = -np.inf
    return np.stack(indices, axis=1), np.stack(values, axis=1)
