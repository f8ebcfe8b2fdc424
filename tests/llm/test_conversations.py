"""Conversation operators against plain versions.  All turns are invented for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from starcast.llm import conversation_repair, conversation_trie, turns

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_turns():
    rng = random.Random(5)
    text = lambda: rng.choice(["Yes.", "No!", "Why?", "Well", "a b.", " ", "", "Go on. \n", None])
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
    rows = [(i, t if rng.random() > 0.1 else None, role(), text()) for i in range(60) for t in range(rng.randint(1, 9))]
    rows += [(100, t, "ua"[t % 2] + "x", f"Long {t // 3}.") for t in range(40)]
    return rows + rows[:20] + [(None, 1, "user", "Lost.")]


@pytest.fixture(scope="module")
def rows():
    return made_up_turns()


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def conversations(rows):
    """{conv_id: turns in order}"""
    found = defaultdict(list)
    for conv, *turn in rows:
        if conv is not None:
            found[conv].append((turn[0], turn[1] or "", turn[2] or ""))
    return {conv: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])) for conv, t in found.items()}


STEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
FULL = {"u": "user", "a": "assistant"}


def cheapest_repair(turns_):
    """(cost, audit, repaired turns), by trying every edit of one turn after another."""
    def with_inserted(best):
        queue = list(best)
        while queue:
            state = queue.pop()
            cost, audit, out = best[state]
            for r in "ua":
                if state in STEP[r]:
                    way = (cost + 2, audit + "I", [*out, (FULL[r], "")])
                    if STEP[r][state] not in best or way[:2] < best[STEP[r][state]][:2]:
                        best[STEP[r][state]] = way
                        queue.append(STEP[r][state])
        return best

    best, counts, seen = with_inserted({0: (0, "", [])}), Counter(), set()
    for _, role, text in turns_:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] += 1
        ways = defaultdict(list)
        for state, (cost, audit, out) in best.items():
            ways[state].append((cost + 3, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if state in STEP.get(role[:1], {}):
                    ways[STEP[role[:1]][state]].append((cost, audit + "K", [*out, (role, text)]))
                for r in "ua":
                    if state in STEP[r]:
                        ways[STEP[r][state]].append((cost + 2, audit + "R", [*out, (FULL[r], text)]))
        best = with_inserted({state: min(w, key=lambda way: way[:2]) for state, w in ways.items()})
    return min((best[s] for s in (0, 3) if s in best), key=lambda way: way[:2]), counts


@pytest.mark.parametrize("block", [1000, 3])
def test_repair_equals_plain_search(table, rows, block, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    report, repaired = conversation_repair.repair_conversations(table.selectExpr("*", "turn as place", "text as cost"))
    left = defaultdict(dict)
    for r in repaired.collect():
        left[r.conv_id][r.place] = (r.role, r.text)
    found = {r.conv_id: r for r in report.collect()}
    wanted = conversations(rows)
    assert found.keys() == wanted.keys()
    for conv, old in wanted.items():
        (cost, audit, out), counts = cheapest_repair(old)
        numbers = [t for t, *_ in old if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(old, old[1:]))
        r = found[conv]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (gaps, *[counts[f] for f in ("blank", "duplicate", "truncated")], illegal)
        assert (r.cost, r.audit) == (cost, audit)
        assert [left[conv][i + 1] for i in range(len(out))] == out and len(left[conv]) == len(out)


def plain_trie(convs, base_of, skipped):
    rebuilt = {c: [t[1:] for t in convs.get(base_of(c), [])[: skipped(c)] + own[skipped(c):]] for c, own in convs.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, turns_ in rebuilt.items():
        for i in range(len(turns_) + 1):
            members[tuple(turns_[:i])].append(c)
    leaves, saved = Counter(), Counter()
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = leaves[n] or 1
        saved[n] += (len(members[n]) - 1) * (len(n[-1][1]) if n else 0)
        if n:
            children[n[:-1]].append(n)
            leaves[n[:-1]] += leaves[n]
            saved[n[:-1]] += saved[n]
    ends = lambda n: ",".join(str(c) for c in sorted(members[n]) if len(rebuilt[c]) == len(n))
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("block", [1000, 3])
def test_trie_equals_plain_one(spark, table, rows, block, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    convs = conversations(rows)
    assert Counter(map(tuple, conversation_trie.build_trie(table).collect())) == plain_trie(convs, lambda c: c, lambda c: 0)
    base_of, skipped = lambda c: c // 10 * 10 + (c > 50) * 1000, lambda c: c * 7 % 5
    branches = spark.createDataFrame([(c, base_of(c), skipped(c)) for c in convs], "conv_id long, base_id long, skipped long")
    assert Counter(map(tuple, conversation_trie.build_trie(table, branches).collect())) == plain_trie(convs, base_of, skipped)


def test_shared_fingerprints_are_drawn_again(spark, table, rows, monkeypatch):
    # With one hash for all turns under the first seed, only comparing the texts tells them apart.
    drawn, pmod = [], conversation_trie.referred
    monkeypatch.setattr(conversation_trie, "referred", lambda t, seed, folder: drawn.append(pmod(t, seed, folder) if seed else None) or drawn[-1])
    assert conversation_trie.build_trie(table).count() == sum(plain_trie(conversations(rows), lambda c: c, lambda c: 0).values())
    assert len(drawn) == 2
    monkeypatch.undo()
    monkeypatch.setattr(conversation_trie, "PRIMES", (1, 1, 1))
    stored = turns.ordered_turns(table.fillna(""), turns.job_dir(spark, "test"))
    assert conversation_trie.referred(stored, 0, turns.job_dir(spark, "test")) is None


def test_conversations_in_many_ranges_and_without_rows(spark):
    # One conversation holds nearly all rows, so its turns lie in several ranges.
    long = [(7, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(3000)] + [(8, 0, "user", "Hi.")]
    table = spark.createDataFrame(long, SCHEMA)
    report, repaired = conversation_repair.repair_conversations(table)
    assert {(r.conv_id, r.cost, r.audit) for r in report.collect()} == {(7, 0, "K" * 3000), (8, 2, "KI")}
    assert repaired.filter("conv_id = 7 and text = concat('Turn ', place - 1, '.')").count() == 3000
    assert conversation_trie.build_trie(table).count() == 3002
    nothing = table.limit(0)
    assert [df.count() for df in conversation_repair.repair_conversations(nothing)] == [0, 0]
    assert conversation_trie.build_trie(nothing).count() == 0
