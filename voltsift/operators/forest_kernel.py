"""NumPy kernel of the isolation forest (Liu, Ting and Zhou, ICDM 2008; TKDD 2012).

Runs inside Spark tasks on bounded inputs: one group's sample pool, or a block
of small sliding windows. Trees of many groups grow together, level by level.

Randomness is counter-based: every draw is a hash of (seed, group key, tree,
node, purpose) or (seed, group key, tree, row id). A fit therefore depends only
on its seed, its group key and its rows -- not on partitioning, batch sizes or
which other groups share the task -- and can be repeated exactly.

Forest layout: nodes are numbered heap-style, root 1 at depth 0, children
2k (value < split) and 2k+1 (value >= split). Arrays have one column per node
id 0..2**(depth+1)-1 (column 0 unused). `feature` is -1 in leaves and absent nodes.
"""

from __future__ import annotations

import hashlib

import numpy as np

EULER_GAMMA = 0.5772156649
# Path sums are added as integers in units of 1e-9 so that summation order can never move a score.
PATH_UNIT = 1e9

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def mix64(x):
    """SplitMix64 finaliser on uint64 values (wrapping arithmetic)."""
    x = np.asarray(x, dtype=np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * _M1
        x = (x ^ (x >> np.uint64(27))) * _M2
        return x ^ (x >> np.uint64(31))


def unit_uniform(h):
    """Map uint64 hashes to doubles strictly inside (0, 1)."""
    return ((np.asarray(h, dtype=np.uint64) >> np.uint64(11)).astype(np.float64) + 0.5) / 9007199254740992.0


def text_key(*parts) -> int:
    """Stable 64-bit key of a group's key values (e.g. a meter id, or meter id and cursor)."""
    h = hashlib.blake2b(digest_size=8)
    for p in parts:
        if isinstance(p, np.generic):
            p = p.item()
        h.update(repr(p).encode("utf-8"))
        h.update(b"\x1f")
    return int.from_bytes(h.digest(), "little")


def tree_keys(seed: int, group_keys, num_trees: int):
    """(G, T) uint64 keys, one per tree of each group."""
    g = np.asarray(group_keys, dtype=np.uint64).reshape(-1, 1)
    t = np.arange(1, num_trees + 1, dtype=np.uint64).reshape(1, -1)
    with np.errstate(over="ignore"):
        base = mix64(g ^ mix64(np.uint64(seed & 0xFFFFFFFFFFFFFFFF)))
        return mix64(base + t * _GOLDEN)


def c_factor(m):
    """Average path length of an unsuccessful BST search among m points: c(m)."""
    m = np.asarray(m, dtype=np.float64)
    safe = np.maximum(m, 3.0)
    big = 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe
    return np.where(m > 2, big, np.where(m == 2, 1.0, 0.0))


def depth_limit(psi: int, max_depth: int | None) -> int:
    """The depth limit: given, or ceil(log2 psi) as in the papers."""
    if max_depth is not None:
        return int(max_depth)
    return int(np.ceil(np.log2(max(psi, 2))))


def sample_indices(ids, keys_t, psi: int):
    """For each tree, the `psi` rows with the lowest hash u(tree, id); ties by id.

    ids: (n,) int64 row ids of one group. keys_t: (T,) uint64 tree keys.
    Returns (T, min(psi, n)) row positions.
    """
    ids = np.asarray(ids, dtype=np.int64)
    n = len(ids)
    if psi >= n:
        return np.broadcast_to(np.arange(n), (len(keys_t), n))
    hid = mix64(ids.astype(np.uint64))
    out = np.empty((len(keys_t), psi), dtype=np.int64)
    for t, k in enumerate(keys_t):
        u = mix64(hid ^ k)
        low = np.flatnonzero(u <= np.partition(u, psi - 1)[psi - 1])  # only these need sorting
        out[t] = low[np.lexsort((ids[low], u[low]))[:psi]]
    return out


def grow(X, valid, keys, max_depth: int, chunk: int = 4096):
    """Grow one tree per row of `X`.

    X: (B, S, d) samples, one per tree; valid: (B, S) rows present;
    keys: (B,) uint64 tree keys. Returns (feature, split, size, exists),
    each (B, 2**(max_depth+1)).
    """
    B = X.shape[0]
    nn = 2 ** (max_depth + 1)
    feature = np.full((B, nn), -1, dtype=np.int16)
    split = np.zeros((B, nn), dtype=np.float64)
    size = np.zeros((B, nn), dtype=np.int64)
    exists = np.zeros((B, nn), dtype=bool)
    for lo in range(0, B, chunk):
        hi = min(B, lo + chunk)
        _grow_chunk(X[lo:hi], valid[lo:hi], keys[lo:hi], max_depth,
                    feature[lo:hi], split[lo:hi], size[lo:hi], exists[lo:hi])
    return feature, split, size, exists


def _grow_chunk(X, valid, keys, max_depth, feature, split, size, exists):
    B, S, d = X.shape
    rows = np.arange(B)
    Xt = np.ascontiguousarray(np.transpose(X, (0, 2, 1)))  # (B, d, S): reduce along contiguous rows
    node_of = np.where(valid, 1, 0).astype(np.int32)
    exists[:, 1] = True
    for depth in range(max_depth + 1):
        for nd in range(2 ** depth, 2 ** (depth + 1)):
            mask = node_of == nd
            cnt = mask.sum(axis=1)
            size[:, nd] = cnt
            if depth == max_depth:
                continue
            live = np.nonzero(cnt >= 2)[0]
            if live.size == 0:
                continue
            Xl = Xt[live]
            ml = mask[live][:, None, :]
            lo = np.where(ml, Xl, np.inf).min(axis=2)
            hi = np.where(ml, Xl, -np.inf).max(axis=2)
            nonconst = hi > lo
            m = nonconst.sum(axis=1)
            ok = m >= 1
            if not ok.any():
                continue
            live, lo, hi, nonconst, m = live[ok], lo[ok], hi[ok], nonconst[ok], m[ok]
            with np.errstate(over="ignore"):
                k1 = mix64(keys[live] + np.uint64(nd) * _GOLDEN)
                k2 = mix64(k1 ^ _M2)
            u1, u2 = unit_uniform(k1), unit_uniform(k2)
            pick = np.minimum((u1 * m).astype(np.int64), m - 1)
            order = np.cumsum(nonconst, axis=1)
            f = np.argmax(nonconst & (order == (pick + 1)[:, None]), axis=1)
            r = np.arange(live.size)
            flo, fhi = lo[r, f], hi[r, f]
            sp = flo + u2 * (fhi - flo)
            feature[live, nd] = f
            split[live, nd] = sp
            exists[live, 2 * nd] = True
            exists[live, 2 * nd + 1] = True
            xf = Xt[live, f, :]
            go = mask[live]
            node_of[live] = np.where(go, 2 * nd + (xf >= sp[:, None]), node_of[live])


def leaf_path_units(size, exists, max_depth: int):
    """Integer path length (units of 1e-9) of every node if it were the leaf reached."""
    nn = size.shape[-1]
    node_depth = np.floor(np.log2(np.maximum(np.arange(nn), 1))).astype(np.float64)
    h = node_depth + c_factor(size)
    return np.where(exists, np.rint(h * PATH_UNIT), 0).astype(np.int64)


def path_sums(X, feature, split, units, max_depth: int, block: int = 1024):
    """Summed path-length units over the trees of one forest for rows X (n, d).

    feature, split, units: (T, nn). Returns (n,) int64. `block` rows at a time
    go down all trees, so memory doesn't grow with n. A row that reaches a leaf
    early goes on to the left; the lowest node there has the leaf's units.
    """
    n, d = X.shape
    T, nn = feature.shape
    units = units.copy()
    for level in range(max_depth):
        lo, hi = 2 ** level, 2 ** (level + 1)
        units[:, hi:2 * hi:2] = np.where(feature[:, lo:hi] < 0, units[:, lo:hi], units[:, hi:2 * hi:2])
    units = units.ravel()
    feat = np.maximum(feature, 0).astype(np.int64).ravel()
    spl = np.where(feature >= 0, split, np.nan).ravel()  # nothing is >= NaN
    base = (np.arange(T, dtype=np.int64) * nn)[:, None]
    out = np.zeros(n, dtype=np.int64)
    for start in range(0, n, block):
        rows = np.ascontiguousarray(X[start:start + block], dtype=np.float64)
        offset = np.arange(len(rows), dtype=np.int64) * d
        values = rows.ravel()
        at = np.broadcast_to(base + 1, (T, len(rows)))
        for _ in range(max_depth):
            right = values.take(feat.take(at) + offset) >= spl.take(at)
            at = 2 * at - base + right
        out[start:start + block] = units.take(at).sum(axis=0)
    return out


def scores_from_units(total_units, num_trees: int, psi: int):
    """2 ** (-mean path / c(psi)); 0.5 when c(psi) is 0 (fewer than two rows).

    c(psi) is taken in the same 1e-9 units as the path lengths, so a forest of
    single-leaf trees (all rows equal) scores exactly 0.5.
    """
    cpsi = float(np.rint(c_factor(psi) * PATH_UNIT) / PATH_UNIT)
    mean_h = np.asarray(total_units, dtype=np.float64) / (num_trees * PATH_UNIT)
    if cpsi <= 0:
        return np.full(mean_h.shape, 0.5)
    return np.power(2.0, -mean_h / cpsi)


def kth_threshold(scores, q_numerator: int, q_denominator: int):
    """k-th smallest score, k = n - floor(n*q), with q = numerator/denominator exactly."""
    n = len(scores)
    if n == 0:
        return np.nan
    k = n - (n * q_numerator) // q_denominator
    return float(np.sort(scores)[k - 1])


def fit_forest_arrays(X, ids, group_key: int, seed: int, num_trees: int, max_samples: int,
                      max_depth: int | None, n_total: int | None = None):
    """Fit one forest on the rows of one group. X: (n, d), ids: (n,).

    `n_total` is the group's full row count when X is a sampled pool of it;
    psi = min(max_samples, n_total). Each tree takes the psi rows with the lowest u(tree, id).
    Returns dict with feature, split, size, exists, units, psi, depth.
    """
    n = X.shape[0]
    n_total = n if n_total is None else int(n_total)
    psi = min(max_samples, n_total)
    depth = depth_limit(psi, max_depth)
    keys = tree_keys(seed, [group_key], num_trees)[0]
    idx = sample_indices(ids, keys, psi)
    S = idx.shape[1]
    Xs = X[idx]
    valid = np.ones((num_trees, S), dtype=bool)
    feature, split, size, exists = grow(Xs, valid, keys, depth)
    units = leaf_path_units(size, exists, depth)
    return {"feature": feature, "split": split, "size": size, "exists": exists,
            "units": units, "psi": psi, "depth": depth}


# ---------------------------------------------------------------------------
# Small-window kernel: windows of at most 128 rows, every tree on every row.
#
# A node's rows are a bit mask, one or two 64-bit words wide. Tables made once
# for each window tell which rows differ from a given one in a feature, which
# rank below a given one, and the lowest and highest rank of any eight
# neighbours, so a split is a few lookups. Same draws and same trees as `grow`,
# at a fraction of the work.
# ---------------------------------------------------------------------------

_ONE = np.uint64(1)
SMALL_WINDOW = 128
# Windows fitted together: few enough that their tables stay in a core's cache.
TOGETHER = 64
# A block of this size is taken and given back before a fit. The C library then keeps memory that
# is freed up to this size, instead of fetching new pages for every intermediate array.
KEPT_BYTES = 30 << 20


def _low_bit_index(words):
    """Index of the lowest set bit of nonzero masks, given as a list of uint64 words."""
    index = np.bitwise_count((words[-1] & (~words[-1] + _ONE)) - _ONE).astype(np.int64)
    for w in words[-2::-1]:
        index = np.where(w != 0, np.bitwise_count((w & (~w + _ONE)) - _ONE), index + 64)
    return index


def fit_score_small_windows(Xw, group_keys, seed: int, num_trees: int, depth: int, counts=None):
    """Fit and self-score one forest per window of at most n <= 128 rows.

    Xw: (g, n, d). Of window w only the first `counts[w]` rows are used, or all without counts.
    Returns (g, n) path-unit totals, identical to `grow` + `path_sums`; those of unused rows are 0.
    """
    counts = np.full(len(Xw), Xw.shape[1]) if counts is None else np.asarray(counts)
    np.empty(KEPT_BYTES, dtype=np.uint8)
    keys = tree_keys(seed, group_keys, num_trees)
    return np.concatenate([_fit_score_windows(Xw[i:i + TOGETHER], keys[i:i + TOGETHER], depth, counts[i:i + TOGETHER])
                           for i in range(0, len(Xw), TOGETHER)])


def _look_up(table, index):
    """`table[index]` for indexes that are all in range; numpy is much faster when it may clip them than when it has to check them."""
    return table.take(index, mode="clip")


def _byte(masks, place: int):
    """Rows 8 * place to 8 * place + 7 of each mask, as a number from 0 to 255."""
    return masks[place // 8].astype("<u8", copy=False).view(np.uint8)[place % 8::8].astype(np.int64)


def _rank_spans(rank):
    """Lowest and highest rank in any set of eight neighbouring rows: (256 * g * d * bytes,) pairs of 8-bit numbers.

    rank: (g, d, n). A pair holds the lowest rank and 255 minus the highest, so sets are united by the lesser of each.
    """
    g, d, n = rank.shape
    count = -(-n // 8)
    padded = np.zeros((g, d, 8 * count), dtype=np.uint8)
    padded[:, :, :n] = rank
    of_bit = np.moveaxis(padded.reshape(-1, 8), 1, 0)
    of_bit = np.stack([of_bit, 255 - of_bit], axis=2).reshape(8, -1)
    spans = np.full((256, of_bit.shape[1]), 255, dtype=np.uint8)
    for bit in range(8):
        np.minimum(spans[:1 << bit], of_bit[bit], out=spans[1 << bit:2 << bit])
    return spans.ravel().view(np.uint16)


def _fit_score_windows(Xw, keys, depth: int, counts):
    g, n, d = Xw.shape
    T = keys.shape[1]
    keys = keys.ravel()
    ranks = np.arange(n)
    X = np.where(ranks < counts[:, None, None], Xw.transpose(0, 2, 1), np.nan)  # unused rows rank last
    order = np.argsort(X, axis=2, kind="stable")  # (g, d, n): rows in rank order per feature
    in_order = (np.arange(g * d)[:, None] * n + order.reshape(-1, n)).ravel()
    rank = np.empty(g * d * n, dtype=np.int64)
    rank[in_order] = np.broadcast_to(ranks, (g * d, n)).ravel()
    width = 2 ** n.bit_length()
    values = np.full((g, d, width), np.inf)  # sorted values, padded for the search below
    values[:, :, :n] = X.ravel().take(in_order).reshape(g, d, n)
    # First rank with the same value, and the first after it with a larger one.
    rises = values[:, :, 1:n] > values[:, :, :n - 1]
    first, after = np.zeros((g, d, n), dtype=np.int64), np.full((g, d, n), n)
    np.maximum.accumulate(np.where(rises, ranks[1:], 0), axis=2, out=first[:, :, 1:])
    after[:, :, :-1] = np.minimum.accumulate(np.where(rises, ranks[1:], n)[:, :, ::-1], axis=2)[:, :, ::-1]
    values = values.ravel()
    # below[word][w, f, t]: rows of a rank under t. unlike[word][f][w, r]: rows whose value of f differs from that of row r.
    place = (np.arange(g * d) * n).reshape(g, d, 1) + rank.reshape(g, d, n)
    start = (np.arange(g * d) * (n + 1)).reshape(g, d, 1)
    first, after = ((start + x).ravel().take(place.transpose(1, 0, 2)) for x in (first, after))
    masks, below, unlike = [], [], []
    for word in range(-(-n // 64)):
        everyone = np.uint64((1 << min(64, n - 64 * word)) - 1)
        table = np.zeros((g, d, n + 1), dtype=np.uint64)
        bits = np.where(order >> 6 == word, np.left_shift(_ONE, (order & 63).astype(np.uint64)), np.uint64(0))
        np.bitwise_or.accumulate(bits, axis=2, out=table[:, :, 1:])
        below.append(table.ravel())
        unlike.append((everyone ^ below[-1].take(first) ^ below[-1].take(after)).reshape(d, -1))
        used = np.clip(counts - 64 * word, 0, 64)
        masks.append(np.repeat(np.where(used > 0, ~np.uint64(0) >> (64 - np.maximum(used, 1)).astype(np.uint64), np.uint64(0)), T))
    spans, places = _rank_spans(rank.reshape(g, d, n)), -(-n // 8)
    cells = g * d * places

    small = np.min_scalar_type(d)
    units = np.rint((np.arange(depth + 1)[:, None] + c_factor(np.arange(n + 1))) * PATH_UNIT)
    tree, node = np.arange(g * T), np.ones(g * T, dtype=np.uint64)
    ended = []  # window, units and rows of the nodes that split no further

    def end(which, level):
        rows = [m[which] for m in masks]
        ended.append((tree[which] // T, _look_up(units[level], sum(np.bitwise_count(r).astype(np.int64) for r in rows)), *rows))

    for level in range(depth + 1):
        if level == depth:
            end(slice(None), level)
            break
        window = tree // T
        at = window * n + np.minimum(_low_bit_index(masks), n - 1)  # a split that rounds to an end leaves one side empty
        varied = []
        for f in range(d):
            others = _look_up(unlike[0][f], at)
            others &= masks[0]
            for m, table in zip(masks[1:], unlike[1:]):
                others |= _look_up(table[f], at) & m
            varied.append((others != 0).view(np.uint8))
        m = sum(varied, np.zeros(1, dtype=small))
        splits = m > 0
        if not splits.all():
            end(~splits, level)
            splits = np.flatnonzero(splits)
            tree, node, window, m = (_look_up(x, splits) for x in (tree, node, window, m))
            masks, varied = [_look_up(x, splits) for x in masks], [_look_up(x, splits) for x in varied]
        if not len(tree):
            break
        with np.errstate(over="ignore"):
            k1 = mix64(_look_up(keys, tree) + node * _GOLDEN)
            k2 = mix64(k1 ^ _M2)
        pick = np.minimum((unit_uniform(k1) * m).astype(small), m - 1)
        f, seen = np.zeros((2, len(m)), dtype=small)
        for v in varied:
            seen += v
            f += seen <= pick
        own = window * d + f
        span, cell = np.full(len(own), 0xFFFF, dtype=np.uint16), own * places
        for place in range(places):
            at = _byte(masks, place)
            at *= cells
            at += cell
            here = _look_up(spans[place:], at)
            np.minimum(span.view(np.uint8), here.view(np.uint8), out=span.view(np.uint8))
        low, high = span.view(np.uint8)[::2], 255 - span.view(np.uint8)[1::2]
        base = own * width
        least, most = _look_up(values, base + low), _look_up(values, base + high)
        split = least + unit_uniform(k2) * (most - least)
        # t: how many of the window's rows have a value below the split.
        t, step = base.copy(), width // 2
        while step:
            t += step * (_look_up(values[step - 1:], t) < split)
            step //= 2
        chosen = own * (n + 1) + (t - base)
        lower = [x & _look_up(table, chosen) for x, table in zip(masks, below)]
        masks = [np.concatenate([part, x ^ part]) for x, part in zip(masks, lower)]
        tree, node = np.concatenate([tree, tree]), np.concatenate([2 * node, 2 * node + _ONE])

    window, amount, *rows = (np.concatenate(x) for x in zip(*ended))
    window = window * 256
    # Units are summed for each set of eight neighbouring rows, then for each row. Whole numbers far below 2**53 add up exactly.
    sets = np.stack([np.bincount(window + _byte(rows, place), amount, g * 256) for place in range(places)])
    total = sets.reshape(places, g, 256) @ ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
    return total.transpose(1, 0, 2).reshape(g, -1)[:, :n].astype(np.int64)
