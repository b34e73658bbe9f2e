"""Repeated passages, periodic runs and damaged conversations against plain versions."""

import hashlib
import random
from itertools import product

import numpy as np
import pytest

from kabusieve.llm import dialogues, periods, repeats
from tests.llm.rows import ODD_TEXTS, documents, words


def plain_kept(texts, window):
    """Texts by ascending id without words in windows seen before."""
    seen, kept = set(), []
    for text in texts:
        part, gone = (text or "").encode().split(), set()
        for at in range(len(part) - window + 1):
            key = tuple(part[at:at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        kept.append(b" ".join(w for n, w in enumerate(part) if n not in gone).decode())
    return kept


@pytest.mark.parametrize("pack", [1 << 23, 400])
def test_passages_stay_only_where_they_come_first(spark, monkeypatch, pack):
    monkeypatch.setattr(repeats, "PACK_CHARACTERS", pack)
    passage, copy = words(1, 35), words(2, 90)
    texts = [words(3, 60), f"{words(4, 9)} {passage} {words(5, 30)}", copy, *ODD_TEXTS, f"{passage} {passage}", copy, "red " * 50,
             *(f"{words(n, 7)} {passage[:-40]}\n{words(n, 40)}" for n in range(10, 30)), words(3, 21)]
    found = repeats.remove_repeats(documents(spark, texts)).orderBy("id").collect()
    assert [r.kept for r in found] == plain_kept(texts, 20)
    for r, text in zip(found, texts):
        part = (text or "").encode().split()
        for cut in reversed(r.removed):
            del part[cut.start:cut.start + cut.length]
        assert r.n_words == len((text or "").encode().split()) and b" ".join(part).decode() == r.kept


def test_passages_of_rows_without_or_with_equal_ids(spark):
    text = words(6, 40)
    found = repeats.remove_repeats(documents(spark, [(None, text), (5, text), (5, text), (None, "x")])).collect()
    assert sorted((r.id or 0, len(r.kept.split())) for r in found) == [(0, 0), (0, 1), (5, 0), (5, 40)]
    assert repeats.remove_repeats(documents(spark, [])).collect() == []


def plain_runs(part):
    found = {}
    for period in range(1, len(part) // 4 + 1):
        start = 0
        for at in range(len(part) - period + 1):
            if at + period == len(part) or part[at] != part[at + period]:
                if at + period - start >= max(6, 4 * period):
                    found.setdefault((start, at + period - start), period)
                start = at + 1
    return sorted((*stretch, period) for stretch, period in found.items())


def test_runs_against_a_search_of_every_period(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, "a " * 6, "a " * 5, "a b " * 4, "b " + "a b c " * 5 + "a"]
    for size, letters in product((9, 40, 300), (1, 2, 3, 40)):
        part = [f"w{rng.randrange(letters)}" for _ in range(size)]
        first, period = rng.randrange(size), rng.randrange(1, size // 4 + 1)
        texts += [" ".join(part), " ".join(part[:first] + [part[(first + n % period) % size] for n in range(size)])]
    found = periods.collapse_runs(documents(spark, texts)).orderBy("id").collect()
    for r, text in zip(found, texts):
        part = (text or "").encode().split()
        runs = plain_runs(part)
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(part)
        gone = {n for start, length, period in runs for n in range(start + period, start + length)}
        assert r.collapsed == b" ".join(w for n, w in enumerate(part) if n not in gone).decode()
    assert periods.collapse_runs(documents(spark, [])).collect() == []


def test_common_extensions_of_all_pairs():
    rng = np.random.default_rng(2)
    letters = np.concatenate([rng.integers(0, 2, 40), np.tile([1, 0, 1], 30), rng.integers(0, 2, 30), [9]])
    one, other = (x.ravel() for x in np.triu_indices(len(letters), 1))
    plain = [next(n for n in range(len(letters)) if letters[a + n] != letters[b + n]) for a, b in zip(one, other)]
    assert periods.CommonExtensions(letters)(one, other).tolist() == plain


def plain_repair(signature):
    """Cost and audit of the cheapest way to a proper conversation, over all ways with up to three insertions."""
    best = (10 ** 9, "")

    def go(at, roles, cost, audit):
        nonlocal best
        if cost > best[0] or audit.count("I") > 3:
            return
        if at == len(signature):
            body = roles.removeprefix("s")
            if body == "ua" * (len(body) // 2) and (body or not roles):
                best = min(best, (cost, audit))
        due = "a" if roles.endswith("u") else "u"
        go(at, roles + due, cost + 5, audit + "I")
        if at < len(signature):
            symbol = signature[at]
            go(at + 1, roles, cost + 2, audit + "D")
            if symbol != "-":
                price = 5 * symbol.isupper()
                go(at + 1, roles + due, cost + price + 1, audit + "R")
                if symbol.lower() == due or symbol.lower() == "s" and not roles:
                    go(at + 1, roles + symbol.lower(), cost + price, audit + "K")

    go(0, "", 0, "")
    return best


def test_cheapest_edits_against_all_ways():
    signatures = sorted(("".join(s) for n in range(5) for s in product("suaoUA-", repeat=n)), key=lambda s: s[::-1])[::7]
    for signature, cost, audit, turns in dialogues.cheapest_edits(iter(signatures)):
        assert (cost, audit) == plain_repair(signature), signature
        assert len(turns) == len(audit) - audit.count("D")


def test_repaired_conversations(spark):
    # The turns are made up for the test.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And"),
            (2, 0, "system", "Be kind."), (2, 1, "assistant", "Who?"), (2, 2, "assistant", "Me."), (3, None, None, None),
            (None, 0, "user", "Why?"), (None, 1, "assistant", "So.\n")]
    marked = dialogues.mark_faults(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    plans = dialogues.repair_plans(marked)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert found == {1: (2, 0, 1, 1, 1, 4, "KKDD"), 2: (0, 0, 0, 0, 2, 1, "KRK"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     None: (0, 0, 0, 0, 0, 0, "KK")}
    turns = dialogues.repaired_turns(marked, plans)
    lines = {}
    for r in turns.orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["user:Hi.", "assistant:Hello!"], 2: ["system:Be kind.", "user:Who?", "assistant:Me."],
                     None: ["user:Why?", "assistant:So.\n"]}
    digests = dict(dialogues.conversation_digests(turns).collect())
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}


def test_no_conversations(spark):
    marked = dialogues.mark_faults(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    plans = dialogues.repair_plans(marked)
    assert plans.collect() == [] and dialogues.conversation_digests(dialogues.repaired_turns(marked, plans)).collect() == []
