"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

Training is weakly supervised: many pages identify their article and navigation in the markup, so
no manual labels are needed. That markup is often masked during training, so the model learns to
recognise articles from tags, words and context on pages without semantic markup.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnel_analytics.llm import arrays
from funnel_analytics.llm.bilstm import BiLstm
from funnel_analytics.llm.frames import sample_by_hash
from funnel_analytics.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    PATH_LENGTH,
    UNMARKED,
    Block,
    extract_leaf_blocks,
)
from funnel_analytics.llm.texts import TextBatch, map_texts

# Zone for unmarked blocks on a page with an explicitly marked article.
_OUTSIDE_ARTICLE = 3

# Feature vector layout: one-hot zone, five scalar features, hashed tag path, hashed words.
_NUM_ZONES = 4
_LINK_SHARE, _LOG_WORDS, _ENDS_SENTENCE, _DEPTH_CHANGE, _SAME_PATH = range(
    _NUM_ZONES, _NUM_ZONES + 5
)
_TAG_BUCKETS = 32
_WORD_BUCKETS = 32
_FEATURE_DIM = _NUM_ZONES + 5 + _TAG_BUCKETS + _WORD_BUCKETS

# Prior log odds that the untrained model assigns to zones derived from the markup.
_ZONE_PRIOR_WEIGHT = 8.0
_PAGES_PER_BATCH = 24
_MIN_PROSE_WORDS = 10


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 500,
    max_blocks: int = 80,
    hidden_size: int = 16,
    n_steps: int = 150,
    seed: int = 0,
) -> BiLstm:
    """Train on at most `max_pages` pages, using `max_blocks` blocks from each page's start and end.

    The sample is parsed on the executors, and only the feature vectors are collected. Ids may be
    null or duplicated. With no training text, the model falls back to the markup-based prior and
    keeps blocks that are not marked as boilerplate.
    """

    def featurize_batch(batch: TextBatch) -> pa.Array:
        blocks_per_end = max_blocks // 2
        page_blocks = [
            b[:blocks_per_end] + b[max(blocks_per_end, len(b) - blocks_per_end) :]
            for b in _parse_pages(batch)
        ]
        features, sizes = _featurize_blocks(page_blocks)
        return arrays.list_array(features.ravel(), sizes * _FEATURE_DIM)

    sample_df = sample_by_hash(
        pages.select("page_id", "html"), ["page_id", "html"], max_pages
    )
    page_features = (
        sample_df.select(map_texts(featurize_batch, "html", "array<float>"))
        .toArrow()
        .column(0)
    )
    examples = [
        page.values.to_numpy().reshape(-1, _FEATURE_DIM)
        for page in page_features
        if len(page)
    ]
    examples.sort(key=np.ndarray.tobytes)

    rng = np.random.default_rng(seed)
    skip_weights = np.zeros(_FEATURE_DIM)
    skip_weights[[UNMARKED, ARTICLE, FURNITURE, _OUTSIDE_ARTICLE]] = (
        1,
        _ZONE_PRIOR_WEIGHT,
        -_ZONE_PRIOR_WEIGHT,
        -_ZONE_PRIOR_WEIGHT,
    )
    model = BiLstm.initial(skip_weights, hidden_size, rng)
    return model.trained(_generate_batches(examples, n_steps if examples else 0, rng))


def extract_main_text(pages: DataFrame, model: BiLstm) -> DataFrame:
    """Return `(page_id, url, text)` for every row, using its full `html`, without a shuffle.

    Selected blocks are joined with newlines in document order; `<br>` also ends a block. Null or
    empty HTML and pages without an article produce an empty string. Duplicate rows and rows with
    null ids are preserved, and other columns are ignored.
    """

    def extract_batch(batch: TextBatch) -> pa.Array:
        page_blocks = _parse_pages(batch)
        features, sizes = _featurize_blocks(page_blocks)
        content_masks = np.split(model.logits(features, sizes) > 0, sizes.cumsum()[:-1])
        content_blocks = map(compress, page_blocks, content_masks)
        return pa.array(
            ["\n".join(block.text for block in page) for page in content_blocks],
            pa.string(),
        )

    return pages.select(
        "page_id", "url", map_texts(extract_batch, "html", "string").alias("text")
    )


def _parse_pages(batch: TextBatch) -> list[list[Block]]:
    return [
        extract_leaf_blocks(page.decode(errors="replace"))
        for page in batch.to_arrow().to_pylist()
    ]


def _featurize_blocks(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the block count of each page."""
    sizes = np.array([len(blocks) for blocks in pages])
    features = np.zeros((sizes.sum(), _FEATURE_DIM), np.float32)
    if not len(features):
        return features, sizes
    texts, zones, paths, depths, link_densities = zip(*chain.from_iterable(pages))
    rows = np.arange(len(texts))
    paths = np.array(paths)
    has_previous = arrays.concat_ranges(0, sizes) > 0
    words = TextBatch.of(list(texts)).words()

    features[:, :_NUM_ZONES] = _one_hot_zones(np.array(zones), sizes)
    features[:, _LINK_SHARE] = link_densities
    features[:, _LOG_WORDS] = _log_scale(words.counts)
    features[:, _ENDS_SENTENCE] = [text[-1] in ".!?" for text in texts]
    features[:, _DEPTH_CHANGE] = np.tanh(np.diff(depths, prepend=0)) * has_previous
    features[:, _SAME_PATH] = (paths == np.roll(paths, 1, axis=0)).all(1) & has_previous
    tag_features = features[:, _NUM_ZONES + 5 : -_WORD_BUCKETS]
    word_features = features[:, -_WORD_BUCKETS:]
    for level in range(PATH_LENGTH):
        tag_features[rows, (paths[:, level] >> 5 * level) % _TAG_BUCKETS] += 0.5**level
    buckets = (words.hashes() % np.uint64(_WORD_BUCKETS)).view(np.int64)
    flat_indices = arrays.sizes_to_group_ids(words.counts) * _WORD_BUCKETS + buckets
    counts = np.bincount(flat_indices, minlength=word_features.size).reshape(
        word_features.shape
    )
    word_features[:] = counts / (words.counts[:, None] + 4)
    return features, sizes


def _one_hot_zones(zones: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    has_article = (
        arrays.sum_by_group(zones == ARTICLE, arrays.sizes_to_offsets(sizes)).repeat(
            sizes
        )
        > 0
    )
    return np.eye(_NUM_ZONES)[
        np.where(has_article & (zones == UNMARKED), _OUTSIDE_ARTICLE, zones)
    ]


def _log_scale(n_words: np.ndarray | int) -> np.ndarray:
    return np.float32(np.log1p(n_words) / 3)


def _assign_weak_labels(features: np.ndarray) -> np.ndarray:
    """Label a page's blocks 1 for article text and 0 otherwise.

    On pages with no marked article, ambiguous blocks are labelled NaN.
    """
    if features[:, ARTICLE].any():
        return features[:, ARTICLE].copy()
    is_boilerplate = (features[:, FURNITURE] == 1) | (features[:, _LINK_SHARE] > 0.5)
    is_prose = features[:, _LOG_WORDS] >= _log_scale(_MIN_PROSE_WORDS)
    return np.select([is_boilerplate, is_prose], [0, 1], np.nan)


def _augment_page(
    features: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels with zones perturbed or masked to mimic other sites' markup."""
    features, zones, draw = (
        features.copy(),
        features[:, :_NUM_ZONES].argmax(1),
        rng.random(),
    )
    zones[zones == _OUTSIDE_ARTICLE] = UNMARKED
    sizes = np.array([len(features)])
    if draw < 0.3:
        # Any block type can appear in any zone, e.g. lists in articles or prose in comments.
        reassign_mask = rng.random(len(features)) < 0.3
        zones[reassign_mask] = rng.choice(
            [UNMARKED, ARTICLE, FURNITURE], reassign_mask.sum()
        )
        features[:, :_NUM_ZONES] = _one_hot_zones(zones, sizes)
        return features, _assign_weak_labels(features)
    labels = _assign_weak_labels(features)
    if draw < 0.85:
        zones[(zones == ARTICLE) | (draw < 0.6)] = UNMARKED
        features[:, :_NUM_ZONES] = _one_hot_zones(zones, sizes)
    return features, labels


def _generate_batches(
    examples: list[np.ndarray], n_steps: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for _ in range(n_steps):
        batch_indices = rng.integers(len(examples), size=_PAGES_PER_BATCH)
        pages, labels = zip(
            *(_augment_page(examples[index], rng) for index in batch_indices)
        )
        yield np.concatenate(pages), np.array(
            [len(page) for page in pages]
        ), np.concatenate(labels)
