"""A plain-Python, file-at-a-time restatement of the report rules, used only to check the Spark plans.

It walks each report's lines in order, like a person would with a spreadsheet, so it shares no code
or structure with the DataFrame implementation.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq

LEVEL, NUMBER, SUBJECT = "Cur Wks. Level", "Cur Wks. No.", "Subject (M/E)"
PHONES = ["Tel:", "Tel", "Telephone", "Phone", "Phone Number"]
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
WORD = r"[^\W]"


def pystrip(s):
    return None if s is None else s.strip()


def clean_header(raw):
    if raw is None:
        return None
    s = raw.lstrip("\ufeff").strip().lstrip("\ufeff").strip()
    if s == "Subject1 (M/E)":
        s = SUBJECT
    if re.fullmatch(r"DOE\s*\(Date of Enrollment MM/DD/YY\)", s):
        s = "DOE (Date of Enrollment MM/DD/YY)"
    return s or None


def header_words(name):
    """The words of a header in capitals, and the number sign if it has one."""
    return set(re.findall(r"\w+|#", (name or "").upper()))


def names_worksheet(words):
    return not words.isdisjoint({"WK", "WKS"})


def is_level(name):
    words = header_words(name)
    return names_worksheet(words) and ("LV" in words or any("LEVEL" in w for w in words))


def is_number(name):
    words = header_words(name)
    return names_worksheet(words) and ("#" in words or any("NO" in w for w in words))


def is_subject(n):
    return n == SUBJECT or bool(re.fullmatch(r"Subject \(M/E\)\.[0-9]+", n or ""))


def load_files(data_dir):
    t = pq.read_table(f"{data_dir}/report_lines.parquet").to_pylist()
    latest = {}
    for r in t:
        k = (r["folder"], r["file_name"])
        if k not in latest or r["landed_at"] > latest[k]:
            latest[k] = r["landed_at"]
    files = defaultdict(dict)
    for r in t:
        k = (r["folder"], r["file_name"])
        if r["landed_at"] == latest[k]:
            files[k][r["line_no"]] = r["cells"]
    return files


def resolve(header, raw_sheet, fallback=(10, 11)):
    """List of (name, [positions], orig) in output order, and the ambiguous flag."""
    names = [clean_header(h) for h in header]
    ambiguous = any(is_level(n) and is_number(n) for n in names if n)
    cols = []  # (order, name, positions, orig)
    groups = {"level": [], "number": [], "subject": []}
    for p, n in enumerate(names):
        if n and is_level(n):
            groups["level"].append((p, n))
        elif n and is_number(n):
            groups["number"].append((p, n))
        elif n and is_subject(n):
            groups["subject"].append((p, n))
        elif n is None or n == "" or "Unnamed:" in n:
            continue
        else:
            cols.append((p, n, [p], n))
    appended = 0
    for g, canon in (("level", LEVEL), ("number", NUMBER), ("subject", SUBJECT)):
        cands = groups[g]
        if not cands:
            continue
        if g == "subject":
            ordered = [p for p, _ in cands]
        else:
            ordered = [p for p, n in cands if n == canon] + [p for p, n in cands if n != canon]
        canon_pos = [p for p, n in cands if n == canon]
        if canon_pos:
            order = canon_pos[0]
        else:
            order = 100000 + appended
            appended += 1
        cols.append((order, canon, ordered, None))
    cols.sort(key=lambda c: c[0])
    out = [[c[1], c[2], c[3] if c[3] is not None else c[1]] for c in cols]
    if raw_sheet and fallback:
        if not any(c[0] == LEVEL for c in out) and len(out) > fallback[0]:
            out[fallback[0]][0] = LEVEL
        if not any(c[0] == NUMBER for c in out) and len(out) > fallback[1]:
            out[fallback[1]][0] = NUMBER
    return out, ambiguous


def value(cells, positions):
    for p in positions:
        v = cells[p] if p < len(cells) else None
        if v is not None:
            return v
    return None


def report_month(file_name, raw_sheet):
    base = re.sub(r"\.[^./]*$", "", file_name)
    up = base.upper()
    m = next((i for i, t in enumerate(MONTHS, 1) if t in up), None)
    y = re.search(r"[0-9]{2}([0-9]{2})$", base)
    if m is None or y is None:
        return None
    year = 2000 + int(y.group(1))
    if raw_sheet and m == 12:
        year -= 1
    return dt.date(year, m, 1)


def report_rows(data_dir, fallback=(10, 11), threshold=10, keep_ambiguous=False):
    """Yield (folder, file, raw_sheet, cols, row_no, cells, values) for each kept data line."""
    for (folder, file_name), lines in sorted(load_files(data_dir).items()):
        raw_sheet = file_name.endswith(".xlsx")
        if not raw_sheet and not file_name.endswith(".csv"):
            continue
        hl = 4 if raw_sheet else 0
        if hl not in lines:
            continue
        cols, amb = resolve(lines[hl], raw_sheet, fallback)
        if amb and not keep_ambiguous:
            continue
        for ln in sorted(k for k in lines if k > hl):
            cells = lines[ln]
            vals = [value(cells, c[1]) for c in cols]
            if raw_sheet and threshold is not None and sum(v is None for v in vals) > threshold:
                break
            yield folder, file_name, raw_sheet, cols, amb, ln - hl, cells, vals


def named(cols, vals, name):
    for c, v in zip(cols, vals):
        if c[0] == name:
            return v
    return None


def phone(cols, cells):
    for h in PHONES:
        for c in cols:
            if c[2] == h:
                p = c[1][0]
                return cells[p] if p < len(cells) else None
    return None


def ustrip(s):
    return None if s is None else s.strip()


def full_name(last, first):
    last, first = ustrip(last) or None, ustrip(first) or None
    parts = [p for p in (last, first) if p]
    return ", ".join(parts) if parts else None


def ladder(data_dir):
    out = {}
    for r in pq.read_table(f"{data_dir}/level_ladder.parquet").to_pylist():
        code = (r["level"] or "").strip().upper()
        m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.0*)?\s*", r["lvs_value"] or "")
        out[code] = int(m.group(1)) if m else None
    return out


def centers(data_dir):
    return {r["folder"]: r["center"] for r in pq.read_table(f"{data_dir}/centers.parquet").to_pylist()}


def blank(v):
    return v is None or str(v).strip() == "" or str(v).strip().upper() in ("NAN", "NONE", "NULL")


def build_progress(data_dir):
    lad, cen = ladder(data_dir), centers(data_dir)
    out = []
    for folder, file_name, raw, cols, amb, row_no, cells, vals in report_rows(data_dir):
        names = {c[0] for c in cols}
        if not {"First Name", "Last Name", "Email", LEVEL, NUMBER} <= names:
            continue
        month = report_month(file_name, raw)
        if month is None:
            continue
        level = ustrip(named(cols, vals, LEVEL))
        level = level.upper() if level is not None else None
        subject = "English" if (level or "").startswith("E") else "Math"
        row = dict(first_name=ustrip(named(cols, vals, "First Name")), last_name=ustrip(named(cols, vals, "Last Name")),
                   full_name=full_name(named(cols, vals, "Last Name"), named(cols, vals, "First Name")),
                   email=ustrip(named(cols, vals, "Email")), subject=subject, level=level,
                   lvs=lad.get(level) if level else None, worksheet_no=named(cols, vals, NUMBER),
                   notes=named(cols, vals, "Notes"), progress_date=month, center=cen.get(folder, ""))
        if any(blank(row[k]) for k in ("full_name", "subject", "level", "lvs", "progress_date")):
            continue
        out.append(row)
    return out


def union_reports(data_dir):
    out = []
    for folder, file_name, raw, cols, amb, row_no, cells, vals in report_rows(data_dir):
        out.append(dict(folder=folder, file_name=file_name, row_no=row_no,
                        subject_raw=named(cols, vals, SUBJECT), last_name=named(cols, vals, "Last Name"),
                        first_name=named(cols, vals, "First Name"), dob_raw=named(cols, vals, "DOB (MM/DD/YY)"),
                        address=named(cols, vals, "Address"), tel=phone(cols, cells),
                        email=named(cols, vals, "Email"),
                        enrollment_date_raw=named(cols, vals, "DOE (Date of Enrollment MM/DD/YY)"),
                        level=named(cols, vals, LEVEL), worksheet_no=named(cols, vals, NUMBER),
                        notes=named(cols, vals, "Notes")))
    return out


def build_students(data_dir):
    cen = centers(data_dir)
    required = {"First Name", "Last Name", "DOB (MM/DD/YY)", "Address", "Email", "DOE (Date of Enrollment MM/DD/YY)"}
    groups = {}
    rows = []
    for folder, file_name, raw, cols, amb, row_no, cells, vals in report_rows(data_dir, keep_ambiguous=True):
        if raw and amb:
            continue
        if not required <= {c[0] for c in cols}:
            continue
        month = report_month(file_name, raw)
        order = (month is None, month or dt.date.min, folder, file_name, row_no)
        email = ustrip(named(cols, vals, "Email"))
        key = (email.lower() if email is not None else None, ustrip(named(cols, vals, "First Name")),
               ustrip(named(cols, vals, "Last Name")))
        rows.append((order, key, dict(dob_raw=named(cols, vals, "DOB (MM/DD/YY)"), address=named(cols, vals, "Address"),
                                      tel=ustrip(phone(cols, cells)), source=file_name,
                                      enrollment_date_raw=named(cols, vals, "DOE (Date of Enrollment MM/DD/YY)"),
                                      center=cen.get(folder, ""))))
    rows.sort(key=lambda r: r[0])
    for order, key, attrs in rows:
        g = groups.setdefault(key, {})
        for k, v in attrs.items():
            if g.get(k) is None and v is not None:
                g[k] = v
    out = []
    for (email, first, last), g in groups.items():
        out.append(dict(first_name=first, last_name=last, full_name=full_name(last, first),
                        dob_raw=g.get("dob_raw"), address=g.get("address"), tel=g.get("tel"), source=g.get("source"),
                        email=email, enrollment_date_raw=g.get("enrollment_date_raw"), center=g.get("center")))
    return out


def clean_reports(data_dir):
    out = []
    for folder, file_name, raw, cols, amb, row_no, cells, vals in report_rows(data_dir):
        if not raw:
            continue
        month = report_month(file_name, raw)
        for c, v in zip(cols, vals):
            out.append(dict(folder=folder, file_name=file_name, row_no=row_no, header=c[0], value=v,
                            report_month=month))
    return out


def coalesce_columns(data_dir):
    out = []
    for folder, file_name, raw, cols, amb, row_no, cells, vals in report_rows(data_dir, fallback=None,
                                                                                threshold=None):
        out.append(dict(folder=folder, file_name=file_name, row_no=row_no, level=named(cols, vals, LEVEL),
                        worksheet_no=named(cols, vals, NUMBER), subject_raw=named(cols, vals, SUBJECT)))
    return out


def rejects_report(data_dir):
    out = []
    for (folder, file_name), lines in sorted(load_files(data_dir).items()):
        raw = file_name.endswith(".xlsx")
        if not raw and not file_name.endswith(".csv"):
            continue
        hl = 4 if raw else 0
        if hl not in lines:
            continue
        cols, amb = resolve(lines[hl], raw)
        names = {c[0] for c in cols}
        prog = {"First Name", "Last Name", "Email", LEVEL, NUMBER}
        stud = {"First Name", "Last Name", "DOB (MM/DD/YY)", "Address", "Email", "DOE (Date of Enrollment MM/DD/YY)"}
        if amb:
            out.append(dict(folder=folder, file_name=file_name, job="progress", reason="ambiguous_header"))
        elif not prog <= names:
            out.append(dict(folder=folder, file_name=file_name, job="progress", reason="missing_columns"))
        elif report_month(file_name, raw) is None:
            out.append(dict(folder=folder, file_name=file_name, job="progress", reason="bad_name"))
        if amb and raw:
            out.append(dict(folder=folder, file_name=file_name, job="students", reason="ambiguous_header"))
        elif not stud <= names:
            out.append(dict(folder=folder, file_name=file_name, job="students", reason="missing_columns"))
    return out


def skip_preamble(data_dir):
    out = []
    for (folder, file_name), lines in load_files(data_dir).items():
        if file_name.endswith(".xlsx") and 4 in lines:
            for ln in sorted(k for k in lines if k > 4):
                out.append(dict(folder=folder, file_name=file_name, row_no=ln - 4, header=tuple(lines[4]),
                                cells=tuple(lines[ln])))
    return out


def header_rows(data_dir):
    """(folder, file, raw_sheet, header) of every latest copy's header line."""
    for (folder, name), lines in sorted(load_files(data_dir).items()):
        raw = name.endswith(".xlsx")
        if not raw and not name.endswith(".csv"):
            continue
        hl = 4 if raw else 0
        if hl in lines:
            yield folder, name, raw, list(lines[hl])


def header_aliases(data_dir):
    return [dict(folder=f, file_name=n, position=i, raw=h, name=clean_header(h))
            for f, n, _, header in header_rows(data_dir) for i, h in enumerate(header)]


def header_patterns(data_dir):
    return [dict(folder=r["folder"], file_name=r["file_name"], position=r["position"], name=r["name"],
                 is_level=is_level(r["name"]), is_number=is_number(r["name"]))
            for r in header_aliases(data_dir) if r["name"] is not None]


def optional_columns(data_dir):
    out = []
    for f, n, _, header in header_rows(data_dir):
        names = [clean_header(h) for h in header]
        phone = next((p for p in PHONES if p in names), None)
        out.append(dict(folder=f, file_name=n, phone_header=phone,
                        phone_position=names.index(phone) if phone else None, has_notes="Notes" in names))
    return out


def skip_incomplete(data_dir):
    prog = ["Cur Wks. Level", "Cur Wks. No.", "Email", "First Name", "Last Name"]
    stud = ["Address", "DOB (MM/DD/YY)", "DOE (Date of Enrollment MM/DD/YY)", "Email", "First Name", "Last Name"]
    out = []
    for f, n, raw, header in header_rows(data_dir):
        cols, amb = resolve(header, raw)
        if amb:
            continue
        names = {c[0] for c in cols}
        for job, req in (("progress", prog), ("students", stud)):
            missing = sorted(x for x in req if x not in names)
            if missing:
                out.append(dict(folder=f, file_name=n, job=job, missing=tuple(missing)))
    return out


def profile_history(data_dir):
    per = {}
    for folder, file_name, raw, cols, amb, row_no, cells, vals in report_rows(data_dir):
        month = report_month(file_name, raw)
        if month is None:
            continue
        email = ustrip(named(cols, vals, "Email"))
        key = (email.lower() if email is not None else None, ustrip(named(cols, vals, "First Name")),
               ustrip(named(cols, vals, "Last Name")))
        for attr, v in (("address", named(cols, vals, "Address")), ("tel", phone(cols, cells))):
            v = ustrip(v)
            if not v:
                continue
            k = (key, attr, month)
            order = (folder, file_name, row_no)
            if k not in per or order < per[k][0]:
                per[k] = (order, v)
    series = defaultdict(list)
    for (key, attr, month), (_, v) in per.items():
        series[(key, attr)].append((month, v))
    out = []
    for (key, attr), items in series.items():
        items.sort()
        start = 0
        for i in range(1, len(items) + 1):
            if i == len(items) or items[i][1] != items[start][1]:
                out.append(dict(email=key[0], first_name=key[1], last_name=key[2], attribute=attr,
                                value=items[start][1], valid_from=items[start][0], valid_to=items[i - 1][0]))
                start = i
    return out


def unknown_level_codes(data_dir):
    known = set(ladder(data_dir))
    stats = {}
    for folder, file_name, raw, cols, amb, row_no, cells, vals in report_rows(data_dir):
        level = ustrip(named(cols, vals, LEVEL))
        if not level:
            continue
        level = level.upper()
        if level in known:
            continue
        s = stats.setdefault(level, [0, set(), []])
        s[0] += 1
        s[1].add((folder, file_name))
        m = report_month(file_name, raw)
        if m is not None:
            s[2].append(m)
    return [dict(level=k, rows=v[0], files=len(v[1]), first_month=min(v[2]) if v[2] else None,
                 last_month=max(v[2]) if v[2] else None) for k, v in stats.items()]


def _date_status(text):
    if text is None or text.strip() == "":
        return "blank"
    for pat, order in ((r"([0-9]{4})-([0-9]{2})-([0-9]{2})(\s+[0-9]{2}:[0-9]{2}:[0-9]{2})?", "ymd"),
                       (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", "mdy2"), (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "mdy4")):
        m = re.fullmatch(pat, text, flags=re.ASCII)
        if m:
            a, b, c = int(m.group(1)), int(m.group(2)), int(m.group(3))
            y, mo, d = (a, b, c) if order == "ymd" else (c + (1900 if c >= 70 else 2000) if order == "mdy2" else c, a, b)
            try:
                dt.date(y, mo, d)
                return "parsed"
            except ValueError:
                return "impossible"
    return "unrecognised"


def unparsed_dates(data_dir):
    stats = {}
    for row in union_reports(data_dir):
        for field, raw in (("dob", row["dob_raw"]), ("enrollment_date", row["enrollment_date_raw"])):
            s = stats.setdefault((field, _date_status(raw)), [0, set()])
            s[0] += 1
            s[1].add(raw)
    return [dict(field=f, status=st, rows=v[0], distinct_texts=len({x for x in v[1] if x is not None}))
            for (f, st), v in stats.items()]
