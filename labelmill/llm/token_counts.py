"""Compute token counts and update them incrementally under edits, with exact results.

``build_count_trees`` splits each text into leaves at pre-token boundaries and builds two segment
trees over them: one of character counts, used to locate the leaves affected by an edit, and one of
token counts. Persist that table and use ``apply_edits`` to produce its next version without
re-encoding entire texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm import segment_tree
from labelmill.llm.arrays import list_sums, lengths_to_offsets, local_indices
from labelmill.llm.documents import select_id_and_text
from labelmill.llm.encoding import load_encoder, resolve_tokenizer_path
from labelmill.llm.tasks import Columns, map_batches

_TREE_SCHEMA = "doc_id bigint, text string, n_tokens bigint, char_tree array<int>, token_tree array<int>"
_PIECES_PER_LEAF = 16
# A pre-token boundary depends on the preceding character and this many following characters.
_CUT_LOOKAHEAD = 2


def build_count_trees(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens``, ``char_tree`` and ``token_tree`` for each row.

    Adds no special tokens and requires no shuffle. Null text is treated as empty and has no tokens;
    long texts are not truncated. Duplicate rows and ids are preserved. Rows with a null ``doc_id``
    are dropped, other columns are ignored, and empty input produces an empty result.
    """
    build = partial(_build_trees, resolve_tokenizer_path(tokenizer_path))
    return map_batches(select_id_and_text(docs), build, _TREE_SCHEMA)


def apply_edits(
    trees: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply text edits to the output of ``build_count_trees`` and update its trees.

    The tokenizer must match the one used to build the trees. ``edits`` is an array of structs, each
    replacing ``removed`` characters at the zero-based offset ``start`` with the text ``inserted``.
    Edits are applied sequentially, each to the result of the previous one. Only leaves that an edit
    overlaps, or whose boundary it could move, are re-encoded. The result has two additional
    columns: ``token_change`` and ``reencoded_chars``.

    Null arrays, null edits and edits with a null ``start`` are no-ops. A null ``removed`` defaults
    to 0, a null ``inserted`` to the empty string, and positions are clamped to the text's bounds.
    """

    def normalize_edit(edit: Column) -> Column:
        return F.struct(
            edit["start"].cast("bigint").alias("start"),
            F.coalesce(edit["removed"].cast("bigint"), F.lit(0)).alias("removed"),
            F.coalesce(edit["inserted"].cast("string"), F.lit("")).alias("inserted"),
        )

    valid_edits = F.transform(
        F.filter(edits, lambda edit: edit["start"].isNotNull()), normalize_edit
    )
    rows = trees.select(
        "doc_id", "text", "char_tree", "token_tree", valid_edits.alias("edits")
    )
    schema = f"{_TREE_SCHEMA}, token_change bigint, reencoded_chars bigint"
    return map_batches(
        rows,
        partial(_apply_edits_to_batch, resolve_tokenizer_path(tokenizer_path)),
        schema,
    )


def apply_edit_log(
    trees: DataFrame, edit_log: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Run ``apply_edits`` with edits from a log table.

    The log has columns ``doc_id``, ``edit_no``, ``start``, ``removed`` and ``inserted``. Edits are
    applied in ``edit_no`` order, nulls first, with ties broken by the remaining columns. Edits for
    unknown documents are ignored.
    """
    edit = F.struct("edit_no", "start", "removed", "inserted")
    edits_by_doc = edit_log.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )
    joined = trees.drop("edits").join(edits_by_doc, "doc_id", "left")
    return apply_edits(joined, F.col("edits"), tokenizer_path)


@dataclass
class _Document:
    text: str
    char_tree: list[int]
    token_tree: list[int]
    edits: list[dict]
    reencoded_chars: int = 0

    def splice(self, start: int, removed: int, inserted: str) -> tuple[int, int, str]:
        """Edit the text and return the first and last stale leaf and the text they now span."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(removed, 0), len(self.text))
        first_leaf, left, _ = segment_tree.find_leaf(
            self.char_tree, start - _CUT_LOOKAHEAD
        )
        last_leaf, _, right = segment_tree.find_leaf(self.char_tree, stop)
        region = self.text[left:start] + inserted + self.text[stop:right]
        self.text = self.text[:left] + region + self.text[right:]
        self.reencoded_chars += len(region)
        return first_leaf, last_leaf, region


def _compute_leaf_counts(
    tokenizer_path: str, texts: pa.Array
) -> Iterator[tuple[list[int], list[int]]]:
    """Return each text's per-leaf character and token counts. The last leaf holds the remainder."""
    pieces = load_encoder(tokenizer_path).pieces(texts)
    piece_counts = np.diff(pieces.offsets)
    leaf_counts = np.maximum(piece_counts // _PIECES_PER_LEAF, piece_counts > 0)
    leaf_offsets = lengths_to_offsets(leaf_counts)
    starts = (
        np.repeat(pieces.offsets[:-1], leaf_counts)
        + local_indices(leaf_offsets) * _PIECES_PER_LEAF
    )
    boundaries = np.append(starts, len(pieces.codes))
    char_counts = list_sums(
        pc.utf8_length(pieces.distinct).to_numpy()[pieces.codes], boundaries
    ).tolist()
    token_counts = list_sums(
        np.diff(pieces.id_offsets)[pieces.codes], boundaries
    ).tolist()
    return (
        (char_counts[low:high], token_counts[low:high])
        for low, high in pairwise(leaf_offsets.tolist())
    )


def _build_trees(tokenizer_path: str, batch: pa.RecordBatch) -> Columns:
    char_counts, token_counts = zip(
        *_compute_leaf_counts(tokenizer_path, batch["text"])
    )
    token_trees = list(map(segment_tree.build, token_counts))
    return {
        "doc_id": batch["doc_id"],
        "text": batch["text"],
        "n_tokens": list(map(segment_tree.total, token_trees)),
        "char_tree": list(map(segment_tree.build, char_counts)),
        "token_tree": token_trees,
    }


def _apply_edits_to_batch(tokenizer_path: str, batch: pa.RecordBatch) -> Columns:
    texts, char_trees, token_trees = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("text", "char_tree", "token_tree")
    )
    all_edits = batch["edits"].to_pylist()
    documents = [
        _Document(text, char_tree.tolist(), token_tree.tolist(), edits or [])
        for text, char_tree, token_tree, edits in zip(
            texts, char_trees, token_trees, all_edits
        )
    ]
    old_totals = [segment_tree.total(document.token_tree) for document in documents]

    # Apply the n-th edit of every document together so the regions are encoded in a single call.
    pending, edit_index = documents, 0
    while pending := [
        document for document in pending if len(document.edits) > edit_index
    ]:
        stale_spans = [
            document.splice(**document.edits[edit_index]) for document in pending
        ]
        new_counts = _compute_leaf_counts(
            tokenizer_path, pa.array([region for _, _, region in stale_spans])
        )
        for document, (first, last, _), (char_counts, token_counts) in zip(
            pending, stale_spans, new_counts
        ):
            segment_tree.replace(document.char_tree, first, last, char_counts)
            segment_tree.replace(document.token_tree, first, last, token_counts)
        edit_index += 1

    new_totals = [segment_tree.total(document.token_tree) for document in documents]
    return {
        "doc_id": batch["doc_id"],
        "text": [document.text for document in documents],
        "n_tokens": new_totals,
        "char_tree": [document.char_tree for document in documents],
        "token_tree": [document.token_tree for document in documents],
        "token_change": np.subtract(new_totals, old_totals),
        "reencoded_chars": [document.reencoded_chars for document in documents],
    }
