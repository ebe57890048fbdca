"""A plain-Python restatement of the correction-log rules, used only to check the Spark plans."""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

from tests import brute_reports as B


def norm(text):
    return " ".join((text or "").split()).lower()


def find(header, target):
    hits = [i for i, h in enumerate(header) if h is not None and h.lower() == target.lower()]
    if hits:
        return hits[-1]
    hits = [i for i, h in enumerate(header) if h is not None and h.strip().lower() == target.lower()]
    return hits[0] if hits else None


def reports(data_dir):
    """{(folder, file): (header, {row_no: values})} as a correction run sees them."""
    out = {}
    for (folder, name), lines in B.load_files(data_dir).items():
        raw = name.endswith(".xlsx")
        if not raw and not name.endswith(".csv"):
            continue
        hl = 4 if raw else 0
        if hl not in lines:
            continue
        if raw:
            cols, amb = B.resolve(lines[hl], True)
            if amb:
                continue
            header, rows = [c[0] for c in cols], {}
            for ln in sorted(k for k in lines if k > hl):
                vals = [B.value(lines[ln], c[1]) for c in cols]
                if sum(v is None for v in vals) > 10:
                    break
                rows[ln - hl] = vals
        else:
            header = list(lines[hl])
            rows = {ln - hl: list(lines[ln]) for ln in lines if ln > hl}
        out[(folder, name)] = (header, rows)
    return out


def at(vals, p):
    return vals[p] if p is not None and p < len(vals) else None


def file_key(name):
    if name is None:
        return None
    s = name.strip().lower()
    s = re.sub(r"\.csv$", "", s)
    return s or None


def run(data_dir, value="Active"):
    reps = reports(data_dir)
    all_files = {(r["folder"], r["file_name"]) for r in pq.read_table(f"{data_dir}/report_lines.parquet",
                                                                   columns=["folder", "file_name"]).to_pylist()}
    keys = defaultdict(list)
    for folder, name in all_files:
        keys[(folder, re.sub(r"\.[^./]*$", "", name).lower())].append(name)
    log = sorted(pq.read_table(f"{data_dir}/corrections.parquet").to_pylist(), key=lambda r: r["seq"])
    matches, audit, walk = {}, {}, defaultdict(list)
    for c in log:
        active = norm(c["active_changes"]) == norm(value)
        key = file_key(c["file_name"])
        targets = keys.get((c["folder"], key), []) if key else []
        name_key, code = norm(c["name"]), norm(c["subject"])[:1].upper()
        n, usable_any = 0, False
        for t in targets:
            if name_key == "" or (c["folder"], t) not in reps:
                continue
            header, rows = reps[(c["folder"], t)]
            pos = {k: find(header, k) for k in ["Cur Wks. Level", "First Name", "Last Name", "Name"]}
            subj = next((i for i, h in enumerate(header) if h is not None and h.strip().lower().startswith("subject")), None)
            if pos["Cur Wks. Level"] is None or subj is None:
                continue
            usable_any = True
            for row_no, vals in rows.items():
                if code and norm(at(vals, subj))[:1].upper() != code:
                    continue
                first, last = norm(at(vals, pos["First Name"])), norm(at(vals, pos["Last Name"]))
                both = pos["First Name"] is not None and pos["Last Name"] is not None
                form = None
                if both and f"{first} {last}" == name_key:
                    form = "full"
                elif both and " " not in name_key and first == name_key:
                    form = "first"
                elif both and " " not in name_key and last == name_key:
                    form = "last"
                elif pos["Name"] is not None and norm(at(vals, pos["Name"])) == name_key:
                    form = "name"
                if form:
                    matches[(c["seq"], c["folder"], t, row_no)] = form
                    n += 1
                    if active:
                        walk[(c["folder"], t, row_no)].append((c["seq"], c["change_to"], at(vals, pos["Cur Wks. Level"])))
        if not active:
            status = "inactive"
        elif key is None:
            status = "blank_file"
        elif not targets:
            status = "missing_file"
        elif name_key == "":
            status = "blank_name"
        elif not usable_any:
            status = "unusable"
        else:
            status = "unmatched" if n == 0 else "multiple" if n > 1 else "matched"
        audit[c["seq"]] = [status, n, 0]
    applied = {}
    for row, steps in walk.items():
        steps.sort()
        before, changes = steps[0][2], 0
        for seq, new, _ in steps:
            if new != before:
                changes += 1
                audit[seq][2] += 1
            before = new
        applied[row] = (steps[0][2], steps[-1][1], steps[-1][0], changes, len(steps))
    return matches, audit, applied
