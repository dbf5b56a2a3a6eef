"""Main text extraction from web pages using a decision tree over flattened text blocks.

The tree classifies a block using the word counts and link densities of the block and its
neighbours, markup hints, and its position relative to the centre of the main content (see
``block_features``). An ensemble of shallow boosted trees (``scouts``) locates that centre. All trees
are trained on the same labelled pages, with no rule-based pre- or post-filtering. Pages are
processed within their partitions, without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm import decision_tree
from reqsift.llm.arrays import (
    to_list_array,
    offsets,
    owners,
    positions_in_runs,
    iter_row_chunks,
    splitmix64,
)
from reqsift.llm.block_features import (
    FEATURES,
    OWN_FEATURES,
    PageLayout,
    to_feature_matrix,
)
from reqsift.llm.decision_tree import Tree
from reqsift.llm.frames import (
    map_batches,
    materialise,
    sanitise_text,
    with_text_derived_columns,
)
from reqsift.llm.html_blocks import Page, flatten
from reqsift.sources.tables import repartition_across_cores

BLOCK_SEPARATOR = "\n\n"

# Pages are split into this many folds; one is held out from fitting and used to prune the tree.
_PRUNING_FOLDS = 3


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Training samples up to ``max_pages`` pages and ``blocks_per_page`` blocks."""

    max_pages: int = 6_000
    blocks_per_page: int = 20
    max_depth: int = 24
    min_leaf: int = 4
    scouts: int = 80
    scout_depth: int = 5
    scout_leaf: int = 30


@dataclass(frozen=True)
class MainTextExtractor:
    """Boosted trees that locate the main content (``scouts``) and a block classifier (``tree``)."""

    scouts: tuple[Tree, ...]
    tree: Tree


def compute_block_features(
    pages: Iterable[Page], boosted_trees: Sequence[Tree]
) -> np.ndarray:
    """Return the ``FEATURES`` matrix, with one row per block in ``pages``."""
    layout = PageLayout(pages)
    base_features = to_feature_matrix(layout.own_features())
    return np.hstack(
        [
            base_features,
            to_feature_matrix(
                layout.story_features(
                    decision_tree.predict_proba(boosted_trees, base_features)
                )
            ),
        ]
    )


def _labelled_blocks(
    examples: DataFrame, boosted_trees: Sequence[Tree], blocks_per_page: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample blocks from each page and collect their features, main-text labels and page IDs."""

    def label_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "html"):
            pages = [flatten(html) for html in chunk["html"].to_pylist()]
            main_blocks = (
                set(text.split(BLOCK_SEPARATOR))
                for text in chunk["main_text"].to_pylist()
            )
            pairs = zip(pages, main_blocks, strict=True)
            is_main = np.array(
                [b.text in main for page, main in pairs for b in page.blocks], bool
            )
            block_counts = [len(page.blocks) for page in pages]
            page_ids = chunk["page"].to_numpy()[owners(block_counts)]
            sort_keys = splitmix64(
                (page_ids + positions_in_runs(block_counts)).view(np.uint64)
            )
            sample_idx = np.lexsort((sort_keys, owners(block_counts)))[
                positions_in_runs(block_counts) < blocks_per_page
            ]
            features = compute_block_features(pages, boosted_trees)[sample_idx]
            columns = (
                to_list_array(features.ravel(), np.full(*features.shape)),
                is_main[sample_idx],
                page_ids[sample_idx],
            )
            yield pa.record_batch([*columns], ["features", "is_main", "page"])

    schema = "features array<float>, is_main boolean, page long"
    blocks = map_batches(repartition_across_cores(examples), label_blocks, schema)
    features, is_main, page_ids = blocks.toArrow().sort_by("page").columns
    feature_matrix = (
        features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return feature_matrix, is_main.to_numpy(), page_ids.to_numpy()


def train(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> MainTextExtractor:
    """Train an extractor on ``html`` and its ``main_text`` (blocks separated by blank lines).

    If there are no training blocks, the extractor keeps every block.
    """
    texts = examples.select(
        *(sanitise_text(name).alias(name) for name in ("html", "main_text"))
    )
    hashed_df = texts.withColumn("page", F.xxhash64("html", "main_text"))
    sample = materialise(hashed_df.orderBy("page").limit(settings.max_pages))

    features, labels, _ = _labelled_blocks(sample, (), settings.blocks_per_page)
    boosting_params = settings.scouts, settings.scout_depth, settings.scout_leaf
    boosted_trees = decision_tree.fit_boosted_trees(
        features[:, : len(OWN_FEATURES)], labels, *boosting_params
    )

    features, labels, page_ids = _labelled_blocks(
        sample, boosted_trees, settings.blocks_per_page
    )
    is_train = page_ids % _PRUNING_FOLDS > 0
    tree = decision_tree.fit_tree(
        features[is_train], labels[is_train], settings.max_depth, settings.min_leaf
    )
    return MainTextExtractor(
        boosted_trees, decision_tree.prune(tree, features[~is_train], labels[~is_train])
    )


def extract_main_text(pages: DataFrame, extractor: MainTextExtractor) -> DataFrame:
    """Add ``text``: the blocks of the full ``html`` classified as main text, in document order.

    Blocks are separated by a blank line. Character references are decoded, and whitespace within
    a block is collapsed to one space. Ties for the content centre go to the first candidate, and a
    block with probability 0.5 is kept. Null pages, empty pages and pages without main text give an
    empty string. Duplicate rows are preserved, an existing ``text`` column is replaced, and empty
    input gives empty output.
    """

    def extract_batch(htmls: pa.Array) -> list[pa.Array]:
        parsed_pages = [flatten(html) for html in htmls.to_pylist()]
        is_main = (
            decision_tree.predict(
                extractor.tree, compute_block_features(parsed_pages, extractor.scouts)
            )
            >= 0.5
        )
        page_masks = np.split(
            is_main, offsets([len(page.blocks) for page in parsed_pages])[1:-1]
        )
        main_blocks = map(compress, (page.blocks for page in parsed_pages), page_masks)
        return [
            pa.array(
                [
                    BLOCK_SEPARATOR.join(block.text for block in blocks)
                    for blocks in main_blocks
                ]
            )
        ]

    return with_text_derived_columns(pages, extract_batch, "text string", "html")
