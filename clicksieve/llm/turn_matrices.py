"""Build the trie for one shard of paths from padded matrices of turn ids.

With one path per row and the rows sorted lexicographically, a node is a run of rows within a
column. A run starts wherever a row differs from the previous row in that column or an earlier one.

With a single matrix, a few very long paths would leave it mostly padding. The columns are therefore
processed in *bands*. Each band holds only the rows long enough to reach it, sorted first by the
node through which they enter the band.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clicksieve.llm.batches import sizes_to_offsets, strings_to_buffers

TURN_ID_BYTES = 16
# Totals for the subtree below a path's end: children, leaves after the first, and saved code points.
OVERFLOW_COLUMNS = ("children_beyond", "forks_beyond", "saved_beyond")
SHARD_NODES_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, size long, n_convs long, n_children long,"
    " children_beyond long, n_leaves long, saved_tokens long, members array<long>,"
    " edge binary, parent_edge binary, shard array<int>"
)

_PADDING = -1
_MAX_BAND_WIDTH = 1024


class _Band(NamedTuple):
    """A band's paths in sorted order and its nodes, which start at the cell indices in ``firsts``.

    Cells are indexed in column-major order so that a single ``reduceat`` covers every depth.
    """

    rows: np.ndarray
    width: int
    firsts: np.ndarray
    nodes: slice


class _Nodes(NamedTuple):
    """Each node's minimum conversation id, conversation count and a representative turn index."""

    conv_id: np.ndarray
    n_convs: np.ndarray
    turn: np.ndarray


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Build the trie nodes for a shard's paths, independently of all other shards.

    Nodes on the first or last path get an ``edge``: a digest of their turn prefix that is
    consistent across shards.
    """
    conv_ids = shard["conv_id"].to_numpy()
    paths = shard["path"].combine_chunks()
    data, offsets = strings_to_buffers(paths)
    offsets = offsets // TURN_ID_BYTES
    turns = pa.Array.from_buffers(
        pa.binary(TURN_ID_BYTES), offsets[-1], [None, pa.py_buffer(data)]
    )
    turn_ids = turns.dictionary_encode().indices.to_numpy()
    nodes, turn_to_node, bands = _find_nodes(conv_ids, turn_ids, offsets)

    n_nodes = len(nodes.turn)
    node_rows = np.searchsorted(offsets, nodes.turn, "right") - 1
    parents = pa.array(
        turn_to_node[nodes.turn - 1], mask=nodes.turn == offsets[node_rows]
    )
    n_children = np.bincount(parents.drop_null(), minlength=n_nodes)
    sizes = pc.list_flatten(shard["sizes"]).to_numpy()[nodes.turn].astype(np.int64)
    overflow_children, overflow_forks, overflow_saved = (
        shard[name].to_numpy().astype(np.int64) for name in OVERFLOW_COLUMNS
    )
    last_nodes = turn_to_node[offsets[1:] - 1]
    terminal_rows = np.lexsort((conv_ids, last_nodes))
    terminal_rows = terminal_rows[~shard["goes_on"].to_numpy()[terminal_rows]]
    terminal_counts = np.bincount(last_nodes[terminal_rows], minlength=n_nodes)
    edge_digests = _edge_digests(paths, offsets, turn_to_node, n_nodes)
    return pa.table(
        {
            "conv_id": nodes.conv_id,
            "depth": shard["depth"].to_numpy()[node_rows]
            + nodes.turn
            - offsets[node_rows],
            "parent_conv_id": pa.array(nodes.conv_id).take(parents),
            "size": sizes,
            "n_convs": nodes.n_convs,
            "n_children": n_children,
            "children_beyond": np.bincount(
                last_nodes, overflow_children, n_nodes
            ).astype(np.int64),
            "n_leaves": _subtree_sums(n_children == 0, overflow_forks, bands),
            "saved_tokens": _subtree_sums(
                (nodes.n_convs - 1) * sizes, overflow_saved, bands
            ),
            "members": pa.ListArray.from_arrays(
                sizes_to_offsets(terminal_counts), conv_ids[terminal_rows]
            ),
            "edge": edge_digests,
            "parent_edge": edge_digests.take(parents),
            "shard": shard["shard"].take(pc.if_else(edge_digests.is_valid(), 0, None)),
        }
    )


def _find_nodes(
    conv_ids: np.ndarray, turn_ids: np.ndarray, offsets: np.ndarray
) -> tuple[_Nodes, np.ndarray, list[_Band]]:
    """Return the trie nodes, the node index for every turn of every path, and the bands."""
    lengths = np.diff(offsets)
    turn_to_node = np.zeros(len(turn_ids), np.int64)
    rows = np.arange(len(conv_ids))
    depth = 0
    n_nodes = 0
    nodes_by_band, bands = [], []
    while len(rows):
        remaining = lengths[rows] - depth
        width = int(min(2 * remaining.mean(), remaining.max(), _MAX_BAND_WIDTH))
        positions = offsets[rows] + depth + np.arange(width)[:, None]
        padded = np.where(
            positions < offsets[rows + 1],
            turn_ids.take(positions, mode="clip"),
            _PADDING,
        )
        entry_nodes = turn_to_node[positions[0] - 1] if depth else np.zeros_like(rows)
        columns = np.vstack([entry_nodes, padded])

        order = np.lexsort(columns[::-1])
        rows = rows[order]
        positions = positions[:, order].ravel()
        columns = columns[:, order]
        changed = np.ones(columns.shape, bool)
        changed[:, 1:] = columns[:, 1:] != columns[:, :-1]
        is_valid = (columns[1:] != _PADDING).ravel()
        is_node_start = np.logical_or.accumulate(changed, axis=0)[1:].ravel() & is_valid

        node_starts = np.flatnonzero(is_node_start)
        cell_conv_ids = np.where(
            is_valid, np.tile(conv_ids[rows], width), np.iinfo(np.int64).max
        )
        n_convs = np.add.reduceat(is_valid, node_starts, dtype=np.int64)
        nodes_by_band.append(
            _Nodes(
                np.minimum.reduceat(cell_conv_ids, node_starts),
                n_convs,
                positions[node_starts],
            )
        )
        turn_to_node[positions[is_valid]] = (
            n_nodes + np.cumsum(is_node_start)[is_valid] - 1
        )
        bands.append(
            _Band(rows, width, node_starts, slice(n_nodes, n_nodes + len(node_starts)))
        )

        depth = depth + width
        n_nodes = n_nodes + len(node_starts)
        rows = rows[lengths[rows] > depth]
    return (
        _Nodes(*map(np.concatenate, zip(*nodes_by_band, strict=True))),
        turn_to_node,
        bands,
    )


def _subtree_sums(
    values: np.ndarray, overflow: np.ndarray, bands: list[_Band]
) -> np.ndarray:
    """Sum the per-node ``values`` and the per-row ``overflow`` over each subtree.

    Each value is stored in its node's first cell, and a subtree spans the node's rows from its
    column onwards.
    """
    sums = np.zeros(len(values), np.int64)
    overflow = overflow.copy()
    for band in reversed(bands):
        cells = np.zeros((band.width, len(band.rows)), np.int64)
        cells.flat[band.firsts] = values[band.nodes]
        suffix_sums = np.cumsum(cells[::-1], axis=0)[::-1] + overflow[band.rows]
        sums[band.nodes] = np.add.reduceat(suffix_sums.ravel(), band.firsts)
        overflow[band.rows] = suffix_sums[0]
    return sums


def _edge_digests(
    paths: pa.Array, offsets: np.ndarray, turn_to_node: np.ndarray, n_nodes: int
) -> pa.Array:
    digests = np.full(n_nodes, None)
    for path in pc.min(paths), pc.max(paths):
        row = pc.index(paths, path).as_py()
        path_bytes = path.as_py()
        hasher = xxhash.xxh3_128()
        for depth, node in enumerate(turn_to_node[offsets[row] : offsets[row + 1]]):
            hasher.update(
                path_bytes[depth * TURN_ID_BYTES : (depth + 1) * TURN_ID_BYTES]
            )
            digests[node] = hasher.digest()
    return pa.array(digests, pa.binary())
