"""Toxicity scoring with a k-nearest-neighbours (kNN) classifier over TF-IDF cosine similarity.

Text similarity mostly reflects topic and language, which says little about toxicity. The vocabulary
is therefore limited to discriminative words, which a likelihood-ratio test associates with the
toxic label. Out-of-vocabulary words get the minimum weight, 1, and never match. They only increase
the vector norm, so a single discriminative word in a long text does not yield a close neighbour.
Because the norm would eventually dilute any density of discriminative words, long texts are also
scored per passage, and the maximum score is used.

Training examples are stored in a block-max index for exact top-k search. Neighbour votes are
weighted by squared cosine similarity, plus one non-toxic prior vote that weak matches cannot
outweigh. Platt scaling, fitted on leave-one-out votes, maps the toxic vote share to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    log,
    when,
    xxhash64,
)

from offerloom.llm.block_max import BlockMaxIndex
from offerloom.llm.simhash import shingle_hashes
from offerloom.llm.texts import (
    Words,
    concatenated_ranges,
    map_slices,
    map_texts,
    counts_to_offsets,
    tokenize_for_search,
    iter_slices,
    sanitize_text,
)
from offerloom.session import materialize

THRESHOLD = 0.3

_BLOCK_EXAMPLES = 32
_BYTES_PER_POSTING = 48
_EVIDENCE_TOP_K = 5
_PASSAGE_WORDS = 2000
_SHINGLE_WORDS = 5
_NEAR_DUPLICATE_THRESHOLD = 0.8
# Odd multipliers grouped into LSH bands. Each one defines a permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = np.array(
    [pow(5**27, n, 2**64) for n in range(48)], np.uint64
).reshape(12, 4)
# Prior slope and intercept for calibration when there are few or no labels.
_DEFAULT_CALIBRATION = (8.0, -4.0)
_VECTOR_TYPE = pa.struct(
    {"terms": pa.list_(pa.int64()), "weights": pa.list_(pa.float64())}
)
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.bool_()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "words": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings, which bound the model size regardless of the corpus size.

    At most ``max_examples`` distinct labelled texts are sampled by text hash. A word is
    discriminative if at least ``min_toxic_share`` of the examples containing it are toxic and its
    log-likelihood ratio is at least ``min_evidence``; the top ``max_terms`` are selected. An index
    that would exceed ``max_index_bytes`` is rejected before it is collected to the driver.
    """

    neighbours: int = 15
    max_examples: int = 50_000
    max_terms: int = 50_000
    min_toxic_share: float = 0.6
    min_evidence: float = 6.0
    max_index_bytes: int = 256 * 1024 * 1024


@dataclass(frozen=True)
class TfidfVectorizer:
    """A vocabulary of discriminative words with their inverse document frequencies."""

    words: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> pa.Array:
        """Return the in-vocabulary part of each text's L2-normalized vector, using sublinear TF."""
        return self.vectors_of_words(tokenize_for_search(texts))

    def vectors_of_words(self, words: Words) -> pa.Array:
        """Compute ``vectors`` for texts that are already tokenized."""
        lengths = np.diff(words.offsets)
        text_indices, terms, counts = _term_counts(words, self.words)
        weights = (1 + np.log(counts)) * self.idf[terms]
        squared_norms = (
            np.bincount(text_indices, weights**2 - counts, len(lengths)) + lengths
        )
        offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(lengths)))
        fields = (terms, weights / np.sqrt(squared_norms[text_indices]))
        list_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
        return pa.StructArray.from_arrays(list_arrays, type=_VECTOR_TYPE)


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN classifier: indexed examples with their ids and labels, and calibration parameters."""

    space: TfidfVectorizer
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float] = _DEFAULT_CALIBRATION

    def vote(self, neighbour_indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the toxic share of the weighted neighbour votes."""
        weights = cosines**2
        return weights[self.toxic[neighbour_indices]].sum() / (weights.sum() + 1)

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Return the score, top words and neighbours of each text or its most toxic passage."""
        words = tokenize_for_search(texts)
        predictions = list(self._each_verdict(words))
        text_indices, passages = _split_passages(words)
        for text_index, prediction in zip(
            text_indices.tolist(), self._each_verdict(passages)
        ):
            if prediction[0] > predictions[text_index][0]:
                predictions[text_index] = prediction
        return pa.array(predictions, _PREDICTION_TYPE)

    def _each_verdict(self, words: Words) -> Iterator[tuple]:
        default_prediction = (_logistic(self.curve, 0.0), [], [])
        for terms, weights in _iter_vectors(self.space.vectors_of_words(words)):
            yield self._verdict(terms, weights) if len(terms) else default_prediction

    def _verdict(self, terms: np.ndarray, weights: np.ndarray) -> tuple:
        indices, cosines = self.index.top(terms, weights, self.neighbours)
        top_terms = terms[np.argsort(-weights, kind="stable")[:_EVIDENCE_TOP_K]]
        neighbour_fields = (self.doc_ids[indices], cosines, self.toxic[indices])
        return (
            _logistic(self.curve, self.vote(indices, cosines)),
            [self.space.words[term].as_py() for term in top_terms.tolist()],
            list(
                zip(*(field[:_EVIDENCE_TOP_K].tolist() for field in neighbour_fields))
            ),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``toxic``).

    Document frequencies are computed over all ``docs``. Rows with a null id or label are not used
    as examples. Identical texts are deduplicated into one example, which is toxic if at least half
    of its labels are, and near-duplicates are downsampled. If there are no toxic examples, every
    text gets the same low score.
    """
    examples = _downsample_near_duplicates(
        materialize(_sample_examples(docs, labels, settings.max_examples))
    )
    vocabulary = _select_discriminative_words(examples, settings)
    words = vocabulary["word"].combine_chunks()
    vectorizer = TfidfVectorizer(words, _compute_idf(docs, words))

    vector = map_slices("text", _VECTOR_TYPE, lambda: vectorizer.vectors).alias(
        "vector"
    )
    vectors = materialize(examples.select("digest", "doc_id", "toxic", vector))
    size = (
        vectors.agg(F.sum(F.size("vector.terms"))).first()[0] or 0
    ) * _BYTES_PER_POSTING
    if size > settings.max_index_bytes:
        raise ValueError(
            f"the index needs {size} bytes: raise max_index_bytes or use fewer terms"
        )
    # Cluster examples into blocks by their highest-weighted term to keep block-max bounds tight.
    top_term = array_max(arrays_zip("vector.weights", "vector.terms"))["terms"]
    table = vectors.withColumn("heaviest", top_term).toArrow()
    table = table.sort_by([("heaviest", "ascending"), ("digest", "ascending")])

    model = _build_knn_model(vectorizer, table, settings.neighbours)
    votes = _leave_one_out_votes(
        model, vectors, table["digest"], vocabulary["firm"].to_numpy()
    )
    return replace(
        model,
        curve=_fit_platt_scaling(votes["vote"].to_numpy(), votes["toxic"].to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the ``text`` of each row of ``docs``, returning ``doc_id, score, words, neighbours``.

    ``words`` and ``neighbours`` explain the score and hold the top five of each by weight. Ties
    between neighbours depend only on their texts. A text with no discriminative words, including a
    null or empty one, gets empty lists and the minimum score. Null and duplicate ids are preserved,
    other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    return docs.select("doc_id", _verdict(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.where(_verdict(model)["score"] < threshold)


def _verdict(model: ToxicityModel) -> Column:
    return map_slices("text", _PREDICTION_TYPE, lambda: model.verdicts)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample ``digest, doc_id, toxic, text`` rows by hash. Only the sampled texts are shuffled."""
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    texts = texts.withColumn("digest", xxhash64("text"))
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    labelled = materialize(
        texts.select("doc_id", "digest")
        .distinct()
        .join(mean_labels, "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), (avg("toxic") >= 0.5).alias("toxic"))
    )
    # Hashes are uniform, so prefilter to the lowest range to keep the single-partition sort small.
    fraction = (2 * limit + 100) / max(labelled.count(), 1)
    candidates = labelled.where(col("digest") / 2.0**64 + 0.5 <= fraction).orderBy(
        "digest"
    )
    sampled = broadcast(candidates.limit(limit))
    return texts.join(sampled, ["digest", "doc_id"]).dropDuplicates(["digest"])


def _downsample_near_duplicates(examples: DataFrame) -> DataFrame:
    """Downsample near-duplicates, which would otherwise make all their words look discriminative.

    Examples are bucketed by label and MinHash band, then compared with the bucket's representative
    (``original``). An example is dropped only if the Jaccard similarity of its shingles to those of
    a retained representative meets the threshold.
    """

    def compute_shingles(text: str) -> np.ndarray:
        return np.unique(shingle_hashes(text, _SHINGLE_WORDS)).view(np.int64)

    def compute_band_hashes(text: str) -> np.ndarray:
        hashes = shingle_hashes(text, _SHINGLE_WORDS)
        minhashes = [
            np.outer(band, hashes).min(axis=1, initial=2**64 - 1)
            for band in _MINHASH_MULTIPLIERS
        ]
        return np.bitwise_xor.reduce(minhashes, axis=1).view(np.int64)

    hashes_type = pa.list_(pa.int64())
    signatures = examples.select(
        "digest",
        "toxic",
        map_texts("text", hashes_type, compute_band_hashes).alias("bands"),
    )
    bands = materialize(signatures).select(
        "digest", "toxic", explode("bands").alias("band")
    )
    representatives = (
        bands.groupBy("toxic", "band")
        .agg(F.max("digest").alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
    )
    candidate_pairs = materialize(
        bands.join(broadcast(representatives), ["toxic", "band"])
        .where(col("digest") != col("original"))
        .select("digest", "original")
        .distinct()
    )

    def join_shingles(join_key: str, output_col: str) -> DataFrame:
        """Add one side's shingles to the pairs, broadcasting as ``original`` can be a hot key."""
        texts = examples.select(col("digest").alias(join_key), "text")
        matched = texts.join(broadcast(candidate_pairs), join_key, "semi")
        shingled = matched.select(
            join_key, map_texts("text", hashes_type, compute_shingles).alias(output_col)
        )
        return shingled.join(broadcast(candidate_pairs), join_key)

    overlap = F.size(array_intersect("own", "other"))
    near_duplicates = materialize(
        join_shingles("digest", "own")
        .join(join_shingles("original", "other").hint("merge"), ["digest", "original"])
        .where(
            overlap
            >= _NEAR_DUPLICATE_THRESHOLD * (F.size("own") + F.size("other") - overlap)
        )
        .select("digest", "original")
    )
    drop_candidates = broadcast(near_duplicates.select(col("digest").alias("original")))
    digests_to_drop = near_duplicates.join(drop_candidates, "original", "anti").select(
        "digest"
    )
    return examples.join(broadcast(digests_to_drop), "digest", "anti")


def _select_discriminative_words(
    examples: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Return each selected ``word``, flagged ``firm`` if it qualifies with one fewer toxic text."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (False, True):
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["toxic"], toxic))
                ):
                    words = tokenize_for_search(texts)
                    vocabulary = words.values.unique()
                    doc_freqs = np.bincount(_term_counts(words, vocabulary)[1])
                    yield pa.record_batch(
                        {"word": vocabulary, "n": doc_freqs, "hits": doc_freqs * toxic}
                    )

    base_rate = examples.agg((count_if("toxic") + 0.5) / (count("*") + 1)).first()[0]

    def log_likelihood_ratio(n_toxic: Column, n: Column) -> Column:
        classes = ((n_toxic, base_rate), (n - n_toxic, 1 - base_rate))
        return sum(
            when(k > 0, k * log(k / (n * rate))).otherwise(0) for k, rate in classes
        )

    def is_discriminative(n_toxic: Column, n: Column) -> Column:
        mostly_toxic = n_toxic >= n * max(settings.min_toxic_share, base_rate)
        return mostly_toxic & (
            log_likelihood_ratio(n_toxic, n) >= settings.min_evidence
        )

    n_toxic, n = col("hits"), col("n")
    return (
        examples.select("text", "toxic")
        .mapInArrow(count_doc_freqs, "word string, n bigint, hits bigint")
        .groupBy("word")
        .agg(F.sum(n).alias("n"), F.sum(n_toxic).alias("hits"))
        .where(is_discriminative(n_toxic, n))
        .orderBy(log_likelihood_ratio(n_toxic, n).desc(), "word")
        .limit(settings.max_terms)
        .select("word", is_discriminative(n_toxic - 1, n - 1).alias("firm"))
        .toArrow()
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all documents. An extra sentinel term holds the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for texts in (
            texts for batch in batches for texts in iter_slices(batch["text"])
        ):
            np.add.at(
                doc_freqs, _term_counts(tokenize_for_search(texts), vocabulary)[1], 1
            )
            doc_freqs[-1] += len(texts)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_doc_freqs, "term long, n long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.bincount(
        totals["term"].to_numpy(), totals["n"].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _build_knn_model(
    vectorizer: TfidfVectorizer, examples: pa.Table, k: int
) -> ToxicityModel:
    terms, weights = examples["vector"].combine_chunks().flatten()
    postings = (terms.flatten(), pc.list_parent_indices(terms), weights.flatten())
    index = BlockMaxIndex(
        *(arr.to_numpy() for arr in postings), len(vectorizer.words), _BLOCK_EXAMPLES
    )
    doc_ids = examples["doc_id"].to_numpy()
    toxic = examples["toxic"].to_numpy()
    return ToxicityModel(vectorizer, index, doc_ids, toxic, k)


def _leave_one_out_votes(
    model: ToxicityModel,
    vectors: DataFrame,
    digests: pa.ChunkedArray,
    is_stable_term: np.ndarray,
) -> pa.Table:
    """Compute each example's ``vote``, excluding itself and terms selected only because of it."""

    def compute_vote(
        held_out_index: int, terms: np.ndarray, weights: np.ndarray
    ) -> float:
        mask = is_stable_term[terms] | ~model.toxic[held_out_index]
        if not mask.any():
            return 0.0
        indices, cosines = model.index.top(
            terms[mask], weights[mask], model.neighbours + 1
        )
        top_k = np.flatnonzero(indices != held_out_index)[: model.neighbours]
        return model.vote(indices[top_k], cosines[top_k])

    def compute_batch_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = pc.index_in(batch["digest"], digests).to_pylist()
            votes = [
                compute_vote(i, *vec)
                for i, vec in zip(indices, _iter_vectors(batch["vector"]))
            ]
            yield pa.record_batch(
                {"vote": pa.array(votes, pa.float64()), "toxic": batch["toxic"]}
            )

    vote_table = vectors.mapInArrow(
        compute_batch_votes, "vote double, toxic boolean"
    ).toArrow()
    return vote_table.sort_by([("vote", "ascending"), ("toxic", "ascending")])


def _fit_platt_scaling(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method, with weak L2 regularization towards the defaults."""
    positives = toxic.sum()
    negatives = len(toxic) - toxic.sum()
    if not positives:
        return _DEFAULT_CALIBRATION
    targets = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.stack([votes, np.ones_like(votes)])
    params = np.zeros(2)
    reg_param = 0.01
    for _ in range(50):
        scores = _logistic(params, votes)
        gradient = features @ (targets - scores) + reg_param * (
            _DEFAULT_CALIBRATION - params
        )
        hessian = (features * scores * (1 - scores)) @ features.T + reg_param * np.eye(
            2
        )
        params += np.linalg.solve(hessian, gradient)
    return max(float(params[0]), 0.0), float(params[1])


def _logistic(
    params: tuple[float, float], votes: np.ndarray | float
) -> np.ndarray | float:
    return 1 / (1 + np.exp(-params[0] * votes - params[1]))


def _split_passages(words: Words) -> tuple[np.ndarray, Words]:
    """Split texts longer than one passage, returning each passage's text index and words.

    Passages overlap by 50%. The last is aligned to the end of its text, so all have equal length.
    """
    stride = _PASSAGE_WORDS // 2
    max_starts = np.diff(words.offsets) - _PASSAGE_WORDS
    passage_counts = np.where(max_starts > 0, -(-max_starts // stride) + 1, 0)
    text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    passage_indices = concatenated_ranges(np.zeros_like(passage_counts), passage_counts)
    starts = words.offsets[text_indices] + np.minimum(
        passage_indices * stride, max_starts[text_indices]
    )
    sizes = np.full(len(starts), _PASSAGE_WORDS)
    return text_indices, Words(
        words.values.take(concatenated_ranges(starts, sizes)), counts_to_offsets(sizes)
    )


def _term_counts(
    words: Words, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term counts as (text index, term id, count) arrays, ordered by text."""
    term_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
    vocab_size = max(len(vocabulary), 1)
    keys, counts = np.unique(
        (words.owners() * vocab_size + term_ids)[term_ids >= 0], return_counts=True
    )
    return *np.divmod(keys, vocab_size), counts


def _iter_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    terms, weights = vectors.flatten()
    offsets = counts_to_offsets(pc.list_value_length(terms).to_numpy()).tolist()
    terms, weights = terms.flatten().to_numpy(), weights.flatten().to_numpy()
    return (
        (terms[start:end], weights[start:end])
        for start, end in zip(offsets, offsets[1:])
    )
