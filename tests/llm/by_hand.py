"""Naive reference implementations of the corpus operators, using id-to-text dictionaries."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np


def words(text):
    return (text or "").encode().lower().split()


def shingles(text, width):
    tokens = words(text)
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicates(texts, width, threshold_pct=80):
    """Return (distinct shingle count, component id, whether it is kept) for each document id."""
    sets = {key: shingles(text, width) for key, text in texts.items()}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    edges = [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    return {
        key: (len(sets[key]), root, key == root)
        for key, root in components(sets, edges).items()
    }


def repeats(texts, length):
    """Return the removed spans and the remaining bytes for each document id."""
    encoded = {key: (text or "").encode() for key, text in texts.items()}

    def iter_windows(data):
        return (data[start : start + length] for start in range(len(data) - length + 1))

    counts = Counter(
        window for data in encoded.values() for window in iter_windows(data)
    )
    result = {}
    for key, data in encoded.items():
        removed = np.zeros(len(data), bool)
        for start, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                removed[start : start + length] = True
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), removed.__getitem__)
            if is_dup
        ]
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        result[key] = [(run[0], run[-1] + 1) for run in runs], remaining
    return result


def substring_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(prev_row[j] + (item_char != char), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def unigram_scores(train_texts, texts):
    """Return (token count, known token count, add-one smoothed log10 probability) for each id."""
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    total = counts.total() + len(counts) + 1
    scores = {}
    for key, text in texts.items():
        token_counts = [counts[token] for token in [*words(text), None]]
        score = sum(math.log10((count + 1) / total) for count in token_counts)
        scores[key] = len(token_counts), sum(map(bool, token_counts)), score
    return scores


def mix_targets(sizes, max_copies=3):
    """Return each source's target size, assigning weights 1, 2, 3 round-robin."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            src for src in weights if scale * weights[src] > max_copies * sizes[src]
        ]
        if not capped:
            return targets | {
                source: float(scale * weight) for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = max_copies * sizes[source]
            del weights[source]
    return targets


def neighbours(vectors, query_ids, count):
    """Return the ids and dot-product scores of the nearest neighbours for each query id."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    nearest = {}
    for query_id in query_ids:
        scores = np.cumsum(matrix * np.array(vectors[query_id], float), axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][
            :count
        ]
        nearest[query_id] = list(
            zip(ids[top_indices].tolist(), scores[top_indices].tolist())
        )
    return nearest
