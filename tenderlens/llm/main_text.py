"""Main-text extraction from web pages using shallow text features (Kohlschütter et al., 2010).

Each page is split into flat blocks, which a decision tree classifies as content or boilerplate.
Splitting, classification and concatenation run in one task, so there is no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm import decision_tree
from tenderlens.llm.batches import text_udf
from tenderlens.llm.frames import bounded_sample
from tenderlens.llm.html_blocks import FEATURES, blocks_of
from tenderlens.llm.labelled_pages import generate_labelled_pages

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class BlockClassifier:
    """A decision tree that classifies HTML blocks as content or boilerplate.

    Features are the block's position in the page and word and link statistics for the block and
    its neighbours.
    """

    tree: decision_tree.Tree

    @classmethod
    def train(
        cls,
        examples: Iterable[tuple[str, str]],
        max_depth: int = 8,
        min_samples_leaf: int = 5,
    ) -> "BlockClassifier":
        """Train on ``(html, main_text)`` pairs. With no examples, the model drops every block."""
        feature_matrices = [np.empty((0, len(FEATURES)))]
        labels = []
        for html, main_text in examples:
            texts, features = blocks_of(html)
            main_blocks = set(main_text.split(BLOCK_SEPARATOR))
            feature_matrices.append(features)
            labels += (text in main_blocks for text in texts)
        train_features = np.vstack(feature_matrices)
        labels = np.array(labels, bool)
        return cls(
            decision_tree.grow(train_features, labels, max_depth, min_samples_leaf)
        )

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_pages: int = 2000, seed: int = 0
    ) -> "BlockClassifier":
        """Train on at most ``max_pages`` rows with non-null ``html`` and main ``text``."""
        pages = labelled.select("html", "text").dropna()
        return cls.train(
            bounded_sample(pages, "html", max_pages, pages.count(), seed).collect()
        )

    @classmethod
    def default(cls) -> "BlockClassifier":
        return cls.train(generate_labelled_pages())

    def main_texts(self, pages: pa.Array) -> pa.Array:
        texts, features = zip(*map(blocks_of, pages.to_pylist()))
        is_content = decision_tree.predict(self.tree, np.vstack(features))
        page_masks = np.split(is_content, np.cumsum([len(blocks) for blocks in texts]))
        page_texts = [
            BLOCK_SEPARATOR.join(compress(*page)) for page in zip(texts, page_masks)
        ]
        return pa.array(page_texts, pa.string())


def extract_main_text(pages: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Extract the main text from the full ``html``, adding or replacing ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and content blocks
    are joined in page order with a blank line. Null, empty and boilerplate-only pages yield an
    empty string. Malformed HTML never raises an error. Rows are processed independently, so
    duplicates are preserved, and empty input returns an empty result.
    """
    extracted = pages.withColumn(
        "text", text_udf(classifier.main_texts, "string", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
