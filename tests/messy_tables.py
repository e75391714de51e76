"""Generate small, fully synthetic versions of all twelve input tables with data quality issues.

Values have very low cardinality, so key collisions, ambiguous lookups and duplicate rows are far
more common than in real data.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallymill.plans.academic import schema as academic
from tallymill.plans.census import schema as census
from tallymill.plans.sales import records as sales
from tests.support import write_table

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
EMOJI = "\N{GRINNING FACE}"
FULL_WIDTH_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
START_TIME = datetime(2026, 7, 1, 23, 30)

SCHEMAS = {
    **{table.name: table.schema for table in academic.TABLES},
    "academic_inserts": academic.INSERTS_SCHEMA,
    "sales_records": sales.RECORDS_SCHEMA,
    "census_records": census.RECORDS_SCHEMA,
    "census_files": census.FILES_SCHEMA,
}


class MessyDataGenerator(random.Random):
    """Random generator of mostly valid values, with occasional nulls and edge cases."""

    def mostly(self, valid_value, *edge_cases, share=0.04):
        return (
            self.choice([None, *edge_cases]) if self.random() < share else valid_value
        )

    def code(self, prefix, cardinality):
        text = f"{prefix}{self.randrange(cardinality)}"
        return self.mostly(text, text.lower(), f" {text}", prefix * 201)

    def person(self):
        return self.mostly(
            self.choice(["가나다", "Test Person"]), "", EMOJI * 100, "가" * 101
        )

    def day(self):
        return self.mostly(date(2026, 3, self.randint(1, 2)))

    def between(self, low, high):
        return self.mostly(self.randint(low, high), low - 1, high + 1)

    def status(self, *allowed):
        return self.mostly(self.choice(allowed), "enrolled", "ENROLLED ", "", "X" * 21)

    def score(self, *edge_cases):
        valid_score = self.choice(
            ["0", "59.99", "60", "72.5", "85", "94.99", "95", "100"]
        )
        text = self.mostly(valid_score, "-0.5", "100.01", *edge_cases, share=0.25)
        return text and Decimal(text)


def write_messy_tables(spark, data_dir, seed=1):
    """Generate all input tables, write them to `data_dir` and return its path."""
    rng = MessyDataGenerator(seed)
    tables = {
        **_generate_academic_tables(rng),
        "academic_inserts": [_insert(rng, seq) for seq in range(-10, 6000, 2)],
        "sales_records": [
            _generate_sales_record(rng, record_no) for record_no in range(5, 1500, 3)
        ],
        "census_records": _generate_census_records(rng),
        "census_files": [_generate_census_file(rng, file_no) for file_no in range(60)],
    }
    for name, records in tables.items():
        rng.shuffle(records)
        write_table(spark, data_dir, name, SCHEMAS[name], records)
    return str(data_dir)


def _generate_column_values(rng):
    """Generate values for the non-ID columns. Each table uses only those in its schema."""
    return {
        "code": rng.code("D", 16),
        "department_code": rng.code("D", 16),
        "student_no": rng.code("S", 150),
        "professor_no": rng.code("P", 40),
        "course_code": rng.code("C", 24),
        "building": rng.code("B", 3),
        "room_no": rng.code("R", 8),
        "name": rng.person(),
        "email": rng.code("Mail", 400),
        "phone": rng.mostly("000", "0" * 21),
        "description": rng.mostly("가" * 500, "가" * 501),
        "schedule_info": rng.mostly("Mon 1-2", "x" * 101),
        **{name: rng.day() for name in ("hire_date", "admission_date", "assigned_at")},
        "enrolled_at": rng.day(),
        "created_at": rng.mostly(START_TIME),
        "year_level": rng.between(1, 4),
        "credits": rng.between(1, 6),
        "academic_year": rng.between(2000, 2001),
        "semester": rng.between(1, 2),
        "section_no": rng.between(1, 2),
        "capacity": rng.between(1, 9),
    }


def _generate_academic_tables(rng):
    def generate_rows(count, **column_generators):
        return [
            {
                **_generate_column_values(rng),
                "id": row_id,
                **{name: generate() for name, generate in column_generators.items()},
            }
            for row_id in range(1, count + 1)
        ]

    def make_fk_generator(max_id):
        return lambda: 1 if rng.random() < 0.2 else rng.between(1, max_id)

    advisors = generate_rows(
        45, student_id=make_fk_generator(80), professor_id=make_fk_generator(20)
    )
    enrollments = generate_rows(
        600,
        student_id=make_fk_generator(80),
        offering_id=make_fk_generator(70),
        status=lambda: rng.status("ENROLLED", "CANCELLED", "COMPLETED"),
        score=rng.score,
    )
    tables = {
        "departments": generate_rows(14, name=lambda: rng.code("Department ", 60)),
        "classrooms": generate_rows(12),
        "professors": generate_rows(22, department_id=make_fk_generator(12)),
        "students": generate_rows(
            85,
            department_id=make_fk_generator(12),
            status=lambda: rng.status("ENROLLED", "LEAVE", "GRADUATED"),
        ),
        "advisors": advisors + advisors[:9],
        "courses": generate_rows(14, department_id=make_fk_generator(12)),
        "course_offerings": generate_rows(
            75,
            course_id=make_fk_generator(14),
            professor_id=make_fk_generator(20),
            classroom_id=make_fk_generator(12),
        ),
        "enrollments": enrollments + enrollments[:60],
    }
    # Ensure every column except id is null in at least one row.
    for table in academic.TABLES:
        rows = tables[table.name]
        non_id_columns = [name for name in table.columns if name != "id"]
        rows += [
            {**rows[i], "id": 500 + i, name: None}
            for i, name in enumerate(non_id_columns)
        ]
    return tables


def _insert(rng, seq):
    targets = [target.name for target in academic.TARGETS]
    target = rng.choice(
        [*targets, "students", *["enrollments"] * 5, "departments", "Students"]
    )
    omit_candidates = [
        "status",
        "status",
        "assigned_at",
        "enrolled_at",
        "section_no",
        "capacity",
        "name",
    ]
    return {
        **_generate_column_values(rng),
        "seq": seq,
        "received_at": START_TIME + timedelta(hours=rng.randrange(500)),
        "target": target,
        "omitted": rng.mostly(
            rng.sample(omit_candidates, rng.randrange(3)), [None], ["Status"]
        ),
        "status": rng.status(
            "ENROLLED", "LEAVE" if target == "students" else "COMPLETED"
        ),
        "score": rng.score(
            "100.004", "100.005", "-0.004", "-0.005", "999.995", "88.125"
        ),
    }


def _generate_sales_record(rng, record_no):
    def sample_text(*valid_values):
        edge_cases = [
            "",
            " ",
            f"\t{WIDE_SPACE}",
            7,
            True,
            ["a"],
            f" {valid_values[0]}",
            'a,"b"\\\r\nc',
        ]
        return rng.mostly(rng.choice(valid_values), *edge_cases, share=0.12)

    amount = rng.choice(
        [-20, 0, 0.5, 999.99, 1000, 1000.0, 1000.01, 1250, 2200, 2200.0]
    )
    fields = {
        "region": sample_text("서울", "부산", "North", "north", EMOJI, FULL_WIDTH_A),
        "category": sample_text("전자", "의류", "Café"),
        "amount": rng.mostly(amount, "1500", True, [1], share=0.08),
        "month": sample_text("2025-03", "2025-3", "2025-10"),
        "memo": {"amount": 99999},
    }
    payload = {key: value for key, value in fields.items() if rng.random() > 0.02}
    body = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    malformed_bodies = [
        "",
        body[:-1],
        body + "x",
        body.replace('"', "'"),
        "null",
        "7",
        f"[{body}]",
    ]
    return {
        "record_no": record_no,
        "source_file": rng.choice(["big.json", f"till-{rng.randrange(150)}.json"]),
        "received_at": START_TIME + timedelta(hours=rng.randrange(500)),
        "body": rng.mostly(body, *malformed_bodies, share=0.08),
    }


def _generate_respondent(rng):
    def sample_text(*valid_values, share=0.02):
        category = rng.choice(valid_values)
        padded = rng.choice(
            [*[category] * 12, f"\t{category}", f"{category}{NO_BREAK} "]
        )
        return rng.mostly(padded, category.lower(), "", "?", share=share)

    def sample_number(value, *edge_cases):
        return rng.mostly(value, *edge_cases, share=0.01)

    education_num = rng.randint(1, 16)
    age = rng.randint(17, 77)
    is_high_income = rng.random() < (education_num + age / 5) / 50
    return {
        "age": sample_number(age),
        "workclass": sample_text(*["Firm"] * 6, "State", "Unknown", share=0.15),
        "fnlwgt": sample_number(rng.randrange(10**6), -5, 10**12),
        "education": sample_text("School", "Degree", EMOJI, FULL_WIDTH_A),
        "education_num": sample_number(education_num),
        "marital_status": sample_text("Wed", "Single"),
        "occupation": sample_text("Desk", "Field", share=0.15),
        "relationship": sample_text("Head", "Partner"),
        "race": sample_text("Group-A", "Group-B"),
        "sex": sample_text("F", "M"),
        "capital_gain": sample_number(rng.choice([0, 0, 0, 5000])),
        "capital_loss": sample_number(7),
        "hours_per_week": sample_number(
            rng.choice([40, 40, 40, 38, 45 + 5 * is_high_income, 3, 99])
        ),
        "native_country": sample_text("Here", "Île", share=0.1),
        "income": sample_text(
            census.HIGH_INCOME if is_high_income else census.LOW_INCOME, share=0.12
        ),
    }


def _generate_respondents(rng, count):
    """Generate respondents, plus duplicates and pairs differing only in null vs. 'Unknown' occupation."""
    rows = [_generate_respondent(rng) for _ in range(count)]
    near_duplicates = [
        {**row, "occupation": occupation}
        for row in rows[: count // 9]
        for occupation in (None, "Unknown")
    ]
    return rows + rows[: count // 7] + near_duplicates


def _generate_census_records(rng):
    rows = _generate_respondents(rng, 400) + [{}] * 3
    return [
        {**row, "row_no": 3 * i - 20} for i, row in enumerate(rows + [rows[-9]] * 150)
    ]


def _generate_census_file(rng, file_no):
    delimiter = rng.choice([", ", ", ", ","])
    line_end = rng.choice(["\n", "\n", "\r\n"])
    lines = []
    for row in _generate_respondents(
        MessyDataGenerator(file_no % 45), rng.randrange(15)
    ):
        cells = ["?" if row[name] is None else str(row[name]) for name in census.FIELDS]
        edge_case_ages = ["+37", "052", "41.5", "1e2", "４", "9" * 19, "-", "? ?"]
        cells[0] = rng.mostly(cells[0], *edge_case_ages, share=0.08) or ""
        lines.append(
            delimiter.join(rng.mostly(cells, cells[:9], [*cells, "x"]) or census.FIELDS)
        )
    blank_lines = rng.sample(
        ["", " ", delimiter.join("?" * 15), f",{WIDE_SPACE},"], rng.randrange(3)
    )
    content = line_end.join(lines[:2] + blank_lines + lines[2:]) + rng.choice(
        ["", line_end]
    )

    size = len(content.encode())
    digest = hashlib.sha256(content.encode()).hexdigest()
    manifest_fields = {
        "size_bytes": rng.mostly(
            size, size + 1, size + 0.5, float(size), str(size), share=0.1
        ),
        "sha256": rng.mostly(digest, digest.upper(), "0" * 64, 5, share=0.15),
        "expected_rows": rng.mostly(
            len(lines), len(lines) + 1, str(len(lines)), share=0.08
        ),
        "expected_columns": rng.mostly(15, 14, 15.0, True, share=0.08),
    }
    manifest = json.dumps(
        {key: value for key, value in manifest_fields.items() if rng.random() > 0.02}
    )
    return {
        "file_name": f"wave-{file_no}.csv",
        "received_at": START_TIME + timedelta(hours=rng.randrange(500)),
        "content": rng.mostly(content),
        "manifest": rng.mostly(manifest, "", manifest[:-1], f"[{manifest}]", share=0.1),
    }
