"""Repair of conversations whose turns are damaged.

A training conversation has the turns of a user and an assistant in turn, after
an optional system turn.  Rows that are blank or repeat an earlier one have to go;
cut-off ones may stay at a price.  The cheapest edits are found on signatures: one
symbol per row for its role and fault.

Signatures are read from the end into a word graph in which equal endings share
their nodes.  What the rest of a conversation costs depends only on the node and on
the role that is due, so each node is solved once for all conversations that end
alike.  Signatures sorted by their reverse share each ending with their neighbours,
so a task keeps just the path of the latest signature.
"""

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BLANK = r"[^ \t-\r]"
#: A row's faults, the first that applies counts.
FAULTS = ("blank", "duplicate", "truncated")
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: What may come next: (role due, state after it) by state.  A conversation may end in states 0 and 3.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DUE = {START: ("u", AFTER_USER), AFTER_SYSTEM: ("u", AFTER_USER), AFTER_USER: ("a", AFTER_ASSISTANT),
       AFTER_ASSISTANT: ("u", AFTER_USER)}
ROLES = {"u": "user", "a": "assistant"}
END_COSTS = (0, float("inf"), float("inf"), 0)


def _with_insertions(plain: list[tuple]) -> list[tuple]:
    """The cheapest of each state's (cost, edit, next state, stays) and of first inserting the turn that is due."""
    best = list(plain)
    for _ in DUE:
        for state, (_, after) in DUE.items():
            best[state] = min(best[state], (best[after][0] + INSERT, "I", after, True))
    return best


def _solve(symbol: str, rest: list[tuple]) -> list[tuple]:
    """A node's cheapest edit in each state, given the node that follows.

    ``symbol`` is a role's initial, in upper case if the row is cut off, or ``-``
    for a row that has to go.  Edits of equal cost have different initials, so the
    smallest one also starts the smallest audit.
    """
    plain = []
    for state, (due, after) in DUE.items():
        options = [(rest[state][0] + DELETE, "D", state, False)]
        if symbol != "-":
            price = TRUNCATED if symbol.isupper() else 0
            if symbol.lower() == due:
                options.append((rest[after][0] + price, "K", after, False))
            else:
                options.append((rest[after][0] + price + REROLE, "R", after, False))
            if symbol.lower() == "s" and state == START:
                options.append((rest[AFTER_SYSTEM][0] + price, "K", AFTER_SYSTEM, False))
        plain.append(min(options))
    return _with_insertions(plain)


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[str, int, str, list]]:
    """(signature, cost, audit, turns) of each signature; neighbours should have long endings in common.

    ``turns`` are those of the repaired conversation: the place of the row that
    each comes from (0 if inserted) and its new role (None if the row keeps its own).
    """
    last, path = "", [_with_insertions([(cost, "", state, False) for state, cost in enumerate(END_COSTS)])]
    for signature in signatures:
        turned = signature[::-1]
        shared = next((n for n, (a, b) in enumerate(zip(turned, last)) if a != b), min(len(turned), len(last)))
        del path[shared + 1:]
        for symbol in turned[shared:]:
            path.append(_solve(symbol, path[-1]))
        last, state, audit, turns, place = turned, START, [], [], 0
        while (step := path[len(signature) - place][state])[1]:
            _, edit, after, stays = step
            place += not stays
            audit.append(edit)
            if edit != "D":
                turns.append((0 if stays else place, None if edit == "K" else ROLES[DUE[state][0]]))
            state = after
        yield signature, int(path[-1][START][0]), "".join(audit), turns


def mark_faults(rows: DataFrame) -> DataFrame:
    """Add each row's ``place`` in its conversation (from 1), its first ``fault`` or null, and its ``symbol``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows are ordered by turn, nulls
    first, then by role and text.  ``illegal`` tells whether a row's role can't follow the one before.
    A null role or text counts as empty.
    """
    rows = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    ordered = Window.partitionBy("conv_id").orderBy(*order)
    initial = F.left("role", F.lit(1))
    before = F.lag(initial).over(ordered)
    rows = rows.withColumns({"seen": F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))})
    rows = rows.withColumns({
        "place": F.row_number().over(ordered),
        "new_turn": F.coalesce(F.col("turn") != F.lag("turn").over(ordered), F.col("turn").isNotNull()),
        "illegal": before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")})
    fault = F.when(~F.col("text").rlike(BLANK), "blank").when(F.col("seen") > 1, "duplicate").when(
        ~F.col("text").rlike(r"[.!?][ \t-\r]*+\z"), "truncated")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return rows.withColumn("fault", fault).withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "-").when(
        F.col("fault") == "truncated", F.upper(known)).otherwise(known)).drop("seen")


def repair_plans(marked: DataFrame) -> DataFrame:
    """One row per conversation of ``mark_faults``: its counts of faults, and the cheapest edits.

    ``gaps`` counts the turns missing between the first and the last.  ``audit``
    has one letter for each edit in order: K keep, R change the role, D delete,
    I insert an empty turn.  Of equally cheap audits the first by ASCII is taken.
    """
    symbols = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    plans = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in FAULTS), F.count_if(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(symbols, lambda s: s.symbol), "").alias("signature"))

    turns = pa.list_(pa.struct([("row", pa.int32()), ("new_role", pa.string())]))

    def solve(batches):
        found = cheapest_edits(s.as_py() for batch in batches for s in batch.column(0))
        while part := list(islice(found, 1000)):
            texts, costs, audits, lists = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts), pa.array(costs, pa.int64()), pa.array(audits), pa.array(lists, turns)],
                ["signature", "cost", "audit", "turns"])

    turned = F.reverse("signature")
    solved = plans.select("signature").distinct().repartitionByRange(turned).sortWithinPartitions(turned).mapInArrow(
        solve, "signature string, cost long, audit string, turns array<struct<row: int, new_role: string>>")
    return plans.join(solved, "signature").drop("signature")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """(``conv_id``, ``place``, ``role``, ``text``) of the repaired conversations, places from 0; inserted texts are empty."""
    kept = plans.select("conv_id", F.posexplode("turns").alias("to", "turn")).select("conv_id", "to", "turn.*")
    rows = marked.select(F.col("conv_id").alias("conv"), "place", "role", "text")
    return kept.join(rows, (F.col("conv_id").eqNullSafe(F.col("conv"))) & (F.col("row") == F.col("place")), "left").select(
        "conv_id", F.col("to").alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``sha256``) of each conversation's lines ``role:text``, joined by line ends.

    A conversation is hashed as it streams by, so its length doesn't matter.
    """

    def digest(batches):
        now, state = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if state and conv == now:
                    state.update(b"\n")
                else:
                    done += [(now, state.hexdigest())] if state else []
                    now, state = conv, hashlib.sha256()
                state.update(line.as_py().encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "sha256": d} for c, d in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "sha256": state.hexdigest()}], schema)

    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("sha256", pa.string())])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", F.concat_ws(":", "role", "text")).mapInArrow(
        digest, f"conv_id {kind.simpleString()}, sha256 string")
