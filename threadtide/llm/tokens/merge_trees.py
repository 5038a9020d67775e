"""Apply byte-pair merges using a segment tree over the ranks of adjacent pairs.

Leaf i holds `rank * width + i` for the pair starting at symbol i, and each internal node holds the
minimum of its children. The root is therefore the leftmost pair with the lowest rank. Merging it updates
three leaves: its own, the removed right symbol's and the left neighbour's. Each update propagates to
the root, so a word of n symbols takes O(n log n) steps.
"""

import numpy as np

NO_RANK = 2**30
REMOVED_SYMBOL = -1
# Below this many words of the same width, NumPy's per-call overhead makes merging them one by one faster.
MIN_BATCH_WORDS = 24
# Total leaves across the trees in a vectorized batch; small enough to fit in the CPU cache.
LEAVES_PER_BATCH = 2**16


class MergeTable:
    """Rank lookup for merges given as (left id, right id, merged id) rows. A duplicate pair takes its last rank."""

    def __init__(self, merges: np.ndarray):
        self.merged = merges[:, 2]
        self._ranks = {
            pair: rank
            for rank, pair in enumerate((merges[:, 0] << 32 | merges[:, 1]).tolist())
        }
        sorted_entries = [
            *sorted(self._ranks.items()),
            (np.iinfo(np.int64).max, NO_RANK),
        ]
        self._sorted_pairs, self._sorted_ranks = np.array(sorted_entries).T.copy()

    def rank(self, left: int, right: int) -> int:
        return self._ranks.get(left << 32 | right, NO_RANK)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs, self._sorted_ranks[indices], NO_RANK
        )


def merge_single_word(symbols: list[int], merges: MergeTable) -> list[int]:
    """Apply merges to one word in place, replacing the right symbol of each merged pair with `REMOVED_SYMBOL`.

    The word must be padded to a power-of-two length with at least one `REMOVED_SYMBOL`. The remaining
    symbols form a circular linked list, so the padding is also the first symbol's left neighbour.
    """
    width = len(symbols)
    next_pos = [*range(1, width), 0]
    prev_pos = [width - 1, *range(width - 1)]

    def compute_leaf(pos: int) -> int:
        return merges.rank(symbols[pos], symbols[next_pos[pos]]) * width + pos

    tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < NO_RANK * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        symbols[left], symbols[right] = int(merges.merged[rank]), REMOVED_SYMBOL
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for changed_pos in (prev_pos[left], left, right):
            node = width + changed_pos
            tree[node] = compute_leaf(changed_pos)
            while node > 1:
                tree[node >> 1] = min(tree[node], tree[node ^ 1])
                node >>= 1
    return symbols


def merge_word_batch(words: np.ndarray, merges: MergeTable) -> np.ndarray:
    """Vectorized `merge_single_word` over the rows of `words`. Each pass merges every unfinished word's root pair."""
    num_words, width = words.shape
    symbols = words.flatten()
    positions = np.arange(words.size).reshape(words.shape)
    next_pos = np.roll(positions, -1, axis=1).ravel()
    prev_pos = np.roll(positions, 1, axis=1).ravel()

    def compute_leaves(pos: np.ndarray) -> np.ndarray:
        return merges.ranks(symbols[pos], symbols[next_pos[pos]]) * width + (
            pos & (width - 1)
        )

    levels = [compute_leaves(positions)]
    while levels[-1].shape[1] > 1:
        levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
    trees = np.hstack([levels[-1], *reversed(levels)]).ravel()

    word_starts = positions[:, 0]
    while len(word_starts := word_starts[trees[2 * word_starts + 1] < NO_RANK * width]):
        tree_starts = 2 * word_starts
        rank, offset = np.divmod(trees[tree_starts + 1], width)
        left = word_starts + offset
        right = next_pos[left]
        symbols[left], symbols[right] = merges.merged[rank], REMOVED_SYMBOL
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for changed_pos in (prev_pos[left], left, right):
            node = width + changed_pos - word_starts
            subtree_min = compute_leaves(changed_pos)
            trees[tree_starts + node] = subtree_min
            for _ in levels[1:]:
                subtree_min = np.minimum(subtree_min, trees[tree_starts + (node ^ 1)])
                node >>= 1
                trees[tree_starts + node] = subtree_min
    return symbols.reshape(num_words, width)


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, merges: MergeTable
) -> np.ndarray:
    """Apply merges to the words concatenated in `symbols`, batching them by tree width."""
    symbols = symbols.copy()
    starts = np.cumsum(lengths) - lengths
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        indices = np.flatnonzero(widths == width)
        for batch in np.array_split(
            indices, min(len(indices), 1 + len(indices) * width // LEAVES_PER_BATCH)
        ):
            is_symbol = np.arange(width) < lengths[batch, None]
            positions = (starts[batch, None] + np.arange(width))[is_symbol]
            words = np.full(is_symbol.shape, REMOVED_SYMBOL)
            words[is_symbol] = symbols[positions]
            if len(words) < MIN_BATCH_WORDS:
                words = np.array(
                    [merge_single_word(word, merges) for word in words.tolist()]
                )
            else:
                words = merge_word_batch(words, merges)
            symbols[positions] = words[is_symbol]
    return symbols
