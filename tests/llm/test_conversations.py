"""Conversation repair and the prefix trie on small made-up conversations, against brute force."""

import functools
import hashlib
import random
import re

import pytest

from pagelens.llm.prefix_trie import prefix_trie
from pagelens.llm.repair import plan_repairs, repair_digests, repair_turns

SCHEMA = "conv_id long, turn int, role string, text string, place string, key int"
SPACES = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up chats: sound and damaged ones, copies, common beginnings, odd roles, nulls, and one with very many turns."""
    rng = random.Random(3)
    rows = []
    for c in range(160):
        for t in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant"] if rng.random() < 0.5 else ["system", "user", "assistant", "tool", None, ""])
            rows.append((c, rng.choice([t, t, t, None]), role, rng.choice(["Hi.", "Hi.", "Yes", "No!\n", "", " \t", None, "Why? ", "\xa0"])))
    rows += [(1000 + c, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.") for c in range(90) for t in range(4)]
    rows += [(2000, t, "assistant" if t % 2 else "user", "On and on." if t % 3 else "cut") for t in range(3000)]
    rows += [(None, 0, "user", "Lost."), (None, 1, "assistant", "Found.")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(7).cache()


def in_order(turns):
    convs = {}
    for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        convs.setdefault(r.conv_id, []).append((r.turn, r.role or "", r.text or ""))
    return convs


def faults_of(rows):
    """First fault of each turn, by its letter."""
    found, seen = [], set()
    for _, role, text in rows:
        said = text.strip(SPACES)
        found.append("b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """Least cost, audit and turns over every possible repair, compared as whole audits."""

    @functools.cache
    def best(i, last, inserted):
        after = "assistant" if last == "u" else "user"
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 2:
            cost, audit, rest = best(i, after[0], inserted + 1)
            options.append((cost + 2, "I" + audit, ((after, ""), rest)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, rest = best(i + 1, last, 0)
            options.append((cost + 3, "D" + audit, rest))
            if faults[i] in ("", "t"):
                late = faults[i] == "t"
                cost, audit, rest = best(i + 1, after[0], 0)
                options.append((cost + 2 + late, "R" + audit, ((after, text), rest)))
                if role[:1] == after[0] or (role[:1] == "s" and not last):
                    cost, audit, rest = best(i + 1, role[0], 0)
                    options.append((cost + late, "K" + audit, ((role, text), rest)))
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    cost, audit, rest = best(0, "", 0)
    left = []
    while rest:
        left.append(rest[0])
        rest = rest[1]
    return cost, audit, left


def test_repairs_are_the_cheapest(turns):
    plans = plan_repairs(turns)
    got = {r.conv_id: r for r in repair_digests(turns, plans).collect()}
    repaired = {}
    for r in repair_turns(turns, plans).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    convs = in_order(turns)
    assert set(got) == set(convs)
    for conv, rows in convs.items():
        if len(rows) > 100:
            continue
        faults, numbers = faults_of(rows), [t for t, _, _ in rows if t is not None]
        cost, audit, left = cheapest(rows, faults)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        assert tuple(got[conv]) == (conv, gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest)
        assert repaired.get(conv, []) == left


def test_long_conversations_are_repaired_too(turns):
    long = plan_repairs(turns.where("conv_id = 2000")).first()
    assert long.duplicate == 2996 and long.audit.count("D") >= 2996


def test_prefix_nodes_equal_brute_force(turns):
    convs = {c: tuple(r[1:] for r in rows) for c, rows in in_order(turns).items() if c is not None and c != 2000} | {5000: ()}
    members, children = {}, {}
    for c, path in convs.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, want = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        want.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    ids = turns.sparkSession.createDataFrame([(5000,), (3,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns.where("conv_id <> 2000 or conv_id is null"), ids).collect()]
    assert len(got) == len(want) and set(got) == want


def test_one_very_long_conversation_is_one_branch(turns):
    rows = prefix_trie(turns.where("conv_id = 2000")).collect()
    assert sorted(r.depth for r in rows) == list(range(3001)) and {(r.n_convs, r.n_leaves, r.saved_tokens) for r in rows} == {(1, 1, 0)}


def test_no_conversations(turns):
    none = turns.where("false")
    plans = plan_repairs(none)
    assert [f.count() for f in (plans, repair_turns(none, plans), repair_digests(none, plans), prefix_trie(none))] == [0] * 4
    ids = turns.select("conv_id").where("conv_id = 1000").distinct()
    assert [tuple(r)[:7] for r in prefix_trie(none, ids).collect()] == [(1000, 0, None, 1, 0, 1, 0)]
