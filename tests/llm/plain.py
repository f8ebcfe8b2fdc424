"""Plain versions of what the operators compute, for comparison on small tables."""

import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=WORD):
    return pattern.findall((text or "").translate(LOWER))


def shingles(text):
    w = words(text)
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def near_groups(rows, similarity=85):
    """{(doc_id, text): smallest doc_id reachable by links}, comparing all pairs."""
    sets = {row: shingles(row[1]) for row in rows}
    group = {row: row for row in rows}

    def root(row):
        while group[row] != row:
            row = group[row]
        return row

    for a in rows:
        for b in rows:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= similarity * len(sets[a] | sets[b]):
                group[root(a)] = root(b)
    least = {}
    for row in rows:
        least[root(row)] = min(least.get(root(row), row[0]), row[0])
    return {row: least[root(row)] for row in rows}


def quality_counts(text):
    text = text or ""
    w = WORD.findall(text)
    places = defaultdict(list)
    for i in range(len(w) - 2):
        places[tuple(w[i : i + 3])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in (i, i + 1, i + 2)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), len(repeated))


def item_places(items):
    index = defaultdict(set)
    for item_id, text in items:
        w = words(text, PLAIN_WORD)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            index[tuple(w[i : i + n])].add(item_id)
    return index


def contamination(text, index):
    w, hit, items = words(text, PLAIN_WORD), set(), set()
    for n in {len(window) for window in index}:
        for i in range(len(w) - n + 1):
            if found := index.get(tuple(w[i : i + n])):
                hit |= set(range(i, i + n))
                items |= found
    return len(w), len(hit), tuple(sorted(items))


class TokenShares:
    """The smoothed share of each token among all tokens of ``texts``; None ends a text."""

    def __init__(self, texts):
        self.counts = Counter(w for t in texts for w in [*words(t), None])
        self.total, self.different = sum(self.counts.values()), len(self.counts)

    def __call__(self, word):
        return (self.counts[word] + 0.5) / (self.total + 0.5 * (self.different + 1))


def ngram_model(texts, discount=0.75):
    """Token shares, and a function that gives the log10 probability of tokens after up to two others."""
    share, after = TokenShares(texts), defaultdict(Counter)
    for t in texts:
        tokens = [*words(t), None]
        for i in range(1, len(tokens)):
            after[tokens[i - 1],][tokens[i]] += 1
            after["<start>" if i == 1 else tokens[i - 2], tokens[i - 1]][tokens[i]] += 1

    def probability(word, context):
        shorter = probability(word, context[1:]) if context else share(word)
        if not context or not (met := after.get(context)):
            return shorter
        return (max(met[word] - discount, 0) + discount * len(met) * shorter) / sum(met.values())

    def likelihood(tokens):
        ahead = ["<start>", *tokens]
        return sum(math.log10(probability(w, tuple(ahead[max(i - 1, 0) : i + 1]) if i else ())) for i, w in enumerate(tokens))

    return share, likelihood
