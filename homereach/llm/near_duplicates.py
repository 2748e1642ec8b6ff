"""Near-duplicate document clustering: Order MinHash candidates, verified by banded alignment.

Texts that share a sketch form a bucket. Two texts in a bucket that pass the exact similarity check
always end up in the same cluster, without enumerating every pair in the bucket:

1. Collapse exact duplicates into a single node.
2. Align each bucket member with the bucket's centre (its most central text). This resolves a group
   of duplicates of any size in linear time.
3. A bucket may still contain unlinked texts, usually because they quote the same passage. A text
   can only gain a link if most of its shingles occur in texts it isn't linked to yet, so filter on
   shingle overlap counts. Few candidates pass.
4. Compare the remaining candidates within their buckets, in tiles of bounded size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homereach.llm.expressions import sanitize_text
from homereach.llm.order_minhash import OrderMinHash
from homereach.llm.tasks import make_model_udf, iter_slices
from homereach.llm.tiles import find_cross_cluster_links
from homereach.llm.words import Ragged, hash_words
from homereach.operators.components import connected_components
from homereach.operators.joins import skew_join
from homereach.workspace import materialize

# Maximum size in bytes of the word hashes on each side of a tile.
TILE_BYTES = 1 << 20


def find_near_duplicate_clusters(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest document id in its cluster.

    Links are transitive. Matching ignores case and the type of whitespace. A text shorter than a
    shingle only matches equal texts, and all null, empty and blank texts form one cluster.
    Duplicate rows are preserved; a cluster whose ids are all null has a null ``class_id``. Other
    columns are ignored.
    """
    doc_digests, texts = _cluster_documents(docs, method, tile_bytes)
    cluster_ids = texts.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    digest_clusters = skew_join(texts, cluster_ids, ["component"]).select(
        "digest", "class_id"
    )
    return skew_join(
        doc_digests.select("doc_id", "digest"), digest_clusters, ["digest"]
    ).drop("digest")


def deduplicate_documents(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate cluster: the one with the smallest id."""
    _, texts = _cluster_documents(docs, method, tile_bytes)
    first_doc = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "digest", "is_repeated")
    ).alias("first")
    canonical = materialize(texts.groupBy("component").agg(first_doc).select("first.*"))
    keyed_docs = docs.select("doc_id", _text_digest(), F.struct("*").alias("row"))

    def filter_by_keys(keys_df: DataFrame) -> DataFrame:
        join_keys = ["doc_id", "digest"]
        return skew_join(
            keyed_docs,
            keys_df.select(*join_keys),
            join_keys,
            "left_semi",
            match_nulls=True,
        )

    result = filter_by_keys(canonical.filter("NOT is_repeated"))
    duplicate_keys = canonical.filter("is_repeated")
    if not duplicate_keys.isEmpty():
        result = result.unionByName(
            filter_by_keys(duplicate_keys).dropDuplicates(["digest"])
        )
    return result.select("row.*")


def _cluster_documents(
    docs: DataFrame, method: OrderMinHash, tile_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text ``digest``, and each digest's ``component`` and smallest id."""
    sketch_udf = make_model_udf(
        docs.sparkSession, OrderMinHash.sketch, method, "array<long>", 1 << 18
    )
    doc_digests = materialize(
        docs.select(
            "doc_id", _text_digest(), sketch_udf(sanitize_text()).alias("sketches")
        )
    )
    counts_by_id = doc_digests.groupBy("digest", "sketches", "doc_id").count()
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "count"))
    texts = counts_by_id.groupBy("digest", "sketches").agg(
        first_doc["doc_id"].alias("doc_id"),
        (first_doc["count"] > 1).alias("is_repeated"),
        F.sum("count").alias("copies"),
    )
    texts = materialize(texts.withColumn("node", F.monotonically_increasing_id()))

    members = _bucket_members(texts)
    word_hashes = _get_word_hashes(
        docs, texts.join(members.select("node").distinct(), "node")
    )
    non_centres = members.filter("node != centre.node")
    centre_links = _verify_centre_links(non_centres, word_hashes, method)
    unresolved = _find_unresolved_members(non_centres, centre_links)
    candidates = _filter_by_shingle_overlap(
        unresolved.select("node", "clan").distinct(), word_hashes, method
    )
    candidate_members = materialize(unresolved.join(candidates, "node"))
    cross_links = find_cross_cluster_links(
        candidate_members, word_hashes, method, tile_bytes
    )

    links = centre_links.select(
        "node", F.col("centre.node").alias("other")
    ).unionByName(cross_links)
    clustered = texts.drop("sketches").join(connected_components(links), "node", "left")
    return doc_digests, clustered.withColumn(
        "component", F.coalesce("component", "node")
    )


def _text_digest() -> Column:
    return F.unhex(F.left(F.sha2(sanitize_text(), 256), F.lit(32))).alias("digest")


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return ``(bucket, node, centre)`` for buckets with more than one text.

    A text's centrality is the total size of its shared buckets. This favours the original over its
    variants and makes related buckets pick the same centre, so few distinct pairs need aligning.
    """
    entries = texts.select("node", "copies", F.explode("sketches").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialize(
        skew_join(entries, shared_buckets, ["bucket"]).select(
            "bucket", "node", F.struct(centrality, "copies", "node").alias("standing")
        )
    )
    centres = members.groupBy("bucket").agg(F.max("standing").alias("centre"))
    return materialize(skew_join(members.drop("standing"), centres, ["bucket"]))


def _get_word_hashes(docs: DataFrame, selected_texts: DataFrame) -> DataFrame:
    """Return ``(node, words)`` with the serialized word hashes of the selected texts."""
    join_keys = ["doc_id", "digest"]
    keyed_docs = docs.select("doc_id", _text_digest(), sanitize_text().alias("text"))
    matched = skew_join(
        keyed_docs,
        selected_texts.select(*join_keys, "node"),
        join_keys,
        match_nulls=True,
    )
    hash_words_udf = make_model_udf(
        docs.sparkSession, _serialize_word_hashes, None, "binary"
    )
    return materialize(
        matched.select("node", hash_words_udf("text").alias("words")).distinct()
    )


def _serialize_word_hashes(_: None, texts: pa.Array) -> pa.Array:
    return hash_words(texts).to_bytes()


def _verify_centre_links(
    non_centres: DataFrame, word_hashes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the ``(node, centre)`` pairs that pass the exact similarity check."""
    pairs = non_centres.select("node", "centre").distinct()
    with_node_hashes = pairs.join(word_hashes, "node").withColumn(
        "other", F.col("centre.node")
    )
    with_both_hashes = skew_join(
        with_node_hashes, word_hashes.toDF("other", "other_words"), ["other"]
    )

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = pc.binary_join_element_wise(
                batch["words"], batch["other_words"], b""
            )
            for rows in (batch[row_slice] for row_slice in iter_slices(pair_bytes)):
                node_shingles, node_labelled = method.unpack(rows["words"])
                centre_shingles, centre_labelled = method.unpack(rows["other_words"])
                labelled_pairs = zip(node_labelled, centre_labelled)
                overlaps = (
                    len(np.intersect1d(*pair, assume_unique=True))
                    for pair in labelled_pairs
                )
                is_similar = list(
                    map(method.are_similar, node_shingles, centre_shingles, overlaps)
                )
                yield rows.select(["node", "centre"]).filter(pa.array(is_similar))

    return materialize(with_both_hashes.mapInArrow(verify_pairs, pairs.schema))


def _find_unresolved_members(
    non_centres: DataFrame, centre_links: DataFrame
) -> DataFrame:
    """Return ``(bucket, node, clan)`` for buckets whose non-centre members span several clusters.

    ``clan`` is a text's provisional cluster: the most central text it is linked to, or else itself.
    """
    clusters = centre_links.groupBy("node").agg(F.max("centre")["node"].alias("clan"))
    clustered = non_centres.join(clusters, "node", "left").select(
        "bucket", "node", F.coalesce("clan", "node").alias("clan")
    )
    return materialize(
        skew_join(
            clustered, _keys_in_multiple_clusters(clustered, "bucket"), ["bucket"]
        )
    )


def _keys_in_multiple_clusters(df: DataFrame, key: str) -> DataFrame:
    flagged_keys = df.groupBy(key).agg((F.min("clan") < F.max("clan")).alias("mixed"))
    return flagged_keys.filter("mixed").select(key)


def _filter_by_shingle_overlap(
    nodes: DataFrame, word_hashes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``(node, bytes)`` for texts sharing enough shingles with other clusters to match."""
    shingles_udf = make_model_udf(
        word_hashes.sparkSession, _labelled_shingles, method, "array<long>"
    )
    texts = nodes.join(word_hashes, "node").select(
        "node", "clan", shingles_udf("words").alias("shingles")
    )
    texts = materialize(texts.withColumn("size", F.size("shingles")))
    shingles = texts.select(
        "node", "clan", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = skew_join(
        shingles.drop("clan"),
        _keys_in_multiple_clusters(shingles, "shingle"),
        ["shingle"],
    )
    overlaps = shared_shingles.groupBy("node", "size").count()
    meets_threshold = F.col("count") >= F.col("size") * method.similarity - 1e-6
    return overlaps.filter(meets_threshold).select(
        "node", (4 * F.col("size")).alias("bytes")
    )


def _labelled_shingles(method: OrderMinHash, packed: pa.Array) -> pa.Array:
    labelled = method.unpack(packed)[1]
    return Ragged(labelled.values.view(np.int64), labelled.bounds).to_lists()
