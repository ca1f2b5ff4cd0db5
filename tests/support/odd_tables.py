"""Generate small synthetic input tables with nulls, duplicates, skewed keys and malformed text."""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gradewell.sources.tables import SCHEMAS, declared_schema

HOSPITALS = [f"H{number:02d}" for number in range(70)] + ["h01", " H02", "", "007"]
PRODUCTS = [f"P{number:02d}" for number in range(25)] + ["p01", "0042", "", "E01"]
MODELS = [f"E{number:02d}" for number in range(40)]
BARCODES = [f"0880{number:010d}" for number in range(25)] + [
    "880000000001",
    " 08800000000002",
    "",
    "없음",
]
CLASSES = ["의원", "병원", "종합병원", "의원 "]
CATEGORIES = ["Urinalysis", "Blood", "blood", "면역", ""]
AREAS = ["가람시 중구", "가람시　중구", " 나루도  중구", "나루도 서군", "가람시", ""]
DEPARTMENTS = ["내과", "가정의학과", "비뇨의학과", "내과 ", "외과, 응급", "😀과"]
MACHINES = [
    "초음파",
    "인공신장기",
    "혈액투석 인공신장기(신형)",
    "인공 신장기",
    'X선 "디지털"',
    "",
]
EDGE_CASE_TEXTS = [
    "시약",
    ' 3/8" tube, 멸균 ',
    "two\nlines",
    "cr\rand\r\ncrlf",
    "N/A",
    "",
    "back\\slash",
    "#1",
    '"',
    "null",
]
COUNTS = ["1", "2", "03", " 4 ", "2.0", "-", "1234567890", "5\n", "٣", ""]
MALFORMED_BODIES = [
    None,
    "",
    "<html><body><hr>down</body></html>",
    "<response><body><item><ddt>1</dd",
    "<response><item/></response> trailing",
    "<response>a & b</response>",
    "<fault><reason>busy</reason></fault>",
    "<item><ddt>1</ddt></item>",
    "<response><!-- <item/> --><Item/><items/></response>",
]
MALFORMED_CELLS = [
    None,
    "",
    "[]",
    "null",
    '{"name": "Storage", "value": "상온"}',
    "[{'name': 'Storage', 'value': '상온'}]",
    '[{"name": "Storage", "value": "상온"}] trailing',
    '[{"name": "Storage", "value": "상',
    '[{"name": "Storage", "value": NaN}]',
    '[{"name": "Storage", "value": 01}]',
    '[{"name": "Storage", "value": 1, 2: 3}]',
    '[{"name": "Storage", "value": "raw\nbreak"}]',
]


class EdgeCaseDataGenerator(random.Random):
    def skewed(self, values):
        """Sample with skew: return None (8%), the first value (32%) or a uniformly chosen value (60%)."""
        draw = self.random()
        return None if draw < 0.08 else values[0] if draw < 0.4 else self.choice(values)

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 4
        self.shuffle(rows)
        return rows

    def moment(self):
        time_of_day = self.choice([0, 0, 1, 43_200_000_000, 86_399_999_999])
        return datetime(2023, 1, 1) + timedelta(
            days=self.randrange(0, 921, 3), microseconds=time_of_day
        )

    def name(self):
        name = "".join(
            self.choices("가나다라별솔aA", k=self.randint(1, 3))
        ) + self.choice(["내과의원", "병원", " 치과", "의원"])
        edge_cases = [
            "",
            " ",
            "xyz",
            "별 " * 40 + name,
            name + " 😀",
            "분원 " + name,
            unicodedata.normalize("NFD", name),
        ]
        return self.maybe(self.choice(edge_cases) if self.random() < 0.2 else name)

    def address(self):
        area = self.skewed(AREAS)
        return area and area + self.choice([" 솔길 1", " 솔길 2, 3층", " 별로 7", ""])

    def money(self):
        return self.maybe(
            Decimal(self.choice([0, 1000, 1000, -2550, self.randrange(10**7)])) / 100
        )

    def tag(self, name, text):
        if text is None:
            return ""
        element = f"<{name}>{escape(text)}</{name}>"
        return self.choice(
            [element] * 8
            + [
                f"<{name}/>",
                f"<{name}><![CDATA[{text}]]></{name}>",
                f"{element}<{name}>7</{name}>",
            ]
        )

    def body(self, items):
        items_xml = "".join(
            "<item>" + "".join(self.tag(*field) for field in item.items()) + "</item>"
            for item in items
        )
        template = self.choice(
            ["<body><items>{}</items></body>", "{}", "<a><b><c>{}</c></b></a>"]
        )
        total_xml = self.tag(
            "totalCount", self.choice([str(len(items)), "150", " 9", "x", None])
        )
        return f'<?xml version="1.0" encoding="UTF-8"?><response>{template.format(items_xml)}{total_xml}</response>'

    def item(self, operation):
        count = self.maybe(self.choice(COUNTS))
        code = self.skewed(["01", "02", "1"])
        if operation == "registry":
            return dict(
                ykiho=self.maybe(self.choice(HOSPITALS + ["NEW1", "NEW2"])),
                yadmNm=self.name(),
                sgguCdNm="중구",
                addr=self.address(),
                clCdNm=self.skewed(CLASSES),
            )
        if operation == "udi":
            return dict(
                mnfcoNm=self.skewed(["A & B", " A & B ", "다솔"]),
                prductNm="분석기",
                mdlNm=code,
                strgMthd=self.skewed(["상온", "냉장", " "]),
                clsfNm=self.skewed(CATEGORIES),
            )
        return {
            "dgsbjt_info": dict(
                dgsbjtCd=code,
                dgsbjtCdNm=self.skewed(DEPARTMENTS),
                ddt=count,
                mdeptSdrCnt=self.choice(COUNTS),
            ),
            "equip_info": dict(
                eqpCd=code,
                eqpNm=self.skewed(MACHINES),
                eqpCnt=count,
                rmk=self.choice([None, None, "<비고>"]),
            ),
            "nursing_info": {
                "gradeCd": code,
                "grade": "1",
                "Grade": self.choice([None, "S"]),
                "a.b": self.choice([None, "x"]),
            },
            "facility_info": dict(
                prmBedCnt=count,
                oprBedCnt=self.choice(COUNTS),
                ykiho=self.choice([None, "WRONG"]),
            ),
        }[operation]

    def responses(self):
        last_page_by_key = {
            "01/a": 4,
            "01": 2,
            "1/a": 2,
            "11/a": 13,
            "21/b": 6,
            "31/c": 3,
            "31/d": 0,
        }
        requests = [
            ("registry", key, page)
            for key, last_page in last_page_by_key.items()
            for page in range(last_page + 1)
        ]
        requests.remove(("registry", "21/b", 4))
        detail_operations = (
            "dgsbjt_info",
            "equip_info",
            "nursing_info",
            "facility_info",
        )
        requests += [
            (op, key, self.choice([1] * 9 + [2]))
            for op in detail_operations
            for key in self.sample(HOSPITALS + ["NEW1"], 55)
        ]
        requests += [("udi", barcode, 1) for barcode in BARCODES[:22]]
        rows = [
            (
                "other",
                "H01",
                1,
                1,
                datetime(2025, 6, 1),
                200,
                self.body([self.item("udi")] * 3),
                None,
            )
        ]
        for operation, key, page in requests:
            for attempt in sorted(
                self.choices([1, 1, 2, 3, 4], k=self.choice([1, 1, 2, 3]))
            ):
                item_count = (
                    self.randint(1, 6)
                    if operation == "registry"
                    else self.choice([0, 1, 2, 3, 4] * 12 + [103])
                )
                status = 200
                body = self.body([self.item(operation) for _ in range(item_count)])
                if key != "11/a" and self.random() < (
                    0.1 if operation == "registry" else 0.3
                ):
                    status = self.choice([200, 200, 500, None])
                    body = self.choice(MALFORMED_BODIES + [body] * 4)
                fetched_at = datetime(2025, 6, 1, 23) + timedelta(
                    days=self.choice([0, 7, 15]), minutes=15 * self.randrange(8)
                )
                rows.append(
                    (
                        operation,
                        key,
                        page,
                        attempt,
                        fetched_at,
                        status,
                        body,
                        self.choice([None, "timeout"]),
                    )
                )
        self.shuffle(rows)
        return add_row_ids(rows)

    def attributes(self):
        if self.random() < 0.2:
            return self.choice(MALFORMED_CELLS)
        choices = {
            "Manufacturer": ["A & B", " 다솔", ""],
            " Manufacturer* ": ["~tilde", None],
            "Expiry": [
                "2025-06-29",
                "2025-06-30",
                "2025-09-28",
                "2025-09-29",
                "2025-02-30",
                "2025-7-1",
                "2025-07-01\n",
                20250701,
            ],
            "Storage": ["상온", "냉장 "],
            "storage": [True, {"a": [1, '~b " c'], "z": None}, 1.5],
            "Barcode": BARCODES,
            "quantity": [3],
            "Cost (vat.incl)　": [-7],
            "*": ["star"],
        }
        elements = [
            {"name": name, "value": self.choice(choices[name])}
            for name in self.choices(list(choices), k=7)
        ]
        invalid_elements = [
            "7",
            '{"name": "Fake", "value": 1}',
            ["box"],
            {"name": "Storage"},
            {"name": 7, "value": "x"},
            {},
            7,
            None,
            False,
        ]
        elements += self.sample(invalid_elements, self.choice([0, 0, 1]))
        return json.dumps(
            elements, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def sales(self):
        rows = []
        for _ in range(900):
            sold_at = self.moment()
            booked_at = sold_at + self.choice(
                [
                    timedelta(hours=1),
                    timedelta(hours=168),
                    timedelta(hours=168, microseconds=1),
                ]
            )
            ykiho = self.skewed(HOSPITALS[:45] + HOSPITALS[-4:] + ["UNKNOWN"])
            sku = self.skewed(PRODUCTS)
            order_id = self.maybe(self.randrange(300))
            quantity = self.skewed([1, 2, 5, 0, -1])
            rows.append(
                (
                    order_id,
                    ykiho,
                    self.maybe(sold_at),
                    sku,
                    self.skewed(EDGE_CASE_TEXTS),
                    quantity,
                    self.money(),
                    self.money(),
                    booked_at,
                )
            )
        rows.append(
            (None, "H69", None, None, None, None, None, None, datetime(2025, 5, 1))
        )
        return self.with_repeats(add_row_ids(rows))


def add_row_ids(rows):
    return [(3 * index + 1, *row) for index, row in enumerate(rows)]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    gen = EdgeCaseDataGenerator(seed)
    sample_skewed = gen.skewed
    amounts = [1, 0, 2, 3, 8, 40]

    def make_rows(count, *columns):
        return [
            tuple(
                column() if callable(column) else sample_skewed(column)
                for column in columns
            )
            for _ in range(count)
        ]

    def make_sampler(values):
        return lambda: gen.maybe(gen.choice(values))

    codes = ["01", "02", "1", ""]
    grades = ["A", "B", "C", "D", "보류", "a"]
    return {
        "sales_transactions": gen.sales(),
        "api_responses": gen.responses(),
        "hospital_registry": add_row_ids(
            make_rows(
                150,
                make_sampler(HOSPITALS),
                gen.name,
                ["중구", ""],
                gen.address,
                CLASSES,
            )
        ),
        "hospital_departments": gen.with_repeats(
            make_rows(
                200,
                HOSPITALS,
                ["본원", "분원"],
                codes,
                DEPARTMENTS,
                amounts,
                [None, *amounts],
            )
        ),
        "hospital_equipment": gen.with_repeats(
            make_rows(200, HOSPITALS, codes, MACHINES, amounts)
        ),
        "hospital_nursing": gen.with_repeats(
            make_rows(60, HOSPITALS, codes, EDGE_CASE_TEXTS, ["1", "S"])
        ),
        "hospital_facilities": gen.with_repeats(
            make_rows(70, make_sampler(HOSPITALS), amounts, [-1, *amounts])
        ),
        "client_accounts": add_row_ids(
            make_rows(
                260,
                lambda: sample_skewed(range(1, 130)) or 0,
                gen.name,
                gen.address,
                [None, *HOSPITALS],
                grades,
                gen.moment,
            )
        ),
        "client_equipment": add_row_ids(
            make_rows(
                200,
                HOSPITALS,
                MODELS,
                BARCODES,
                CATEGORIES + ["미등록"],
                [date(2024, 2, 29)],
            )
        ),
        "sku_equipment_matching": gen.with_repeats(
            make_rows(60, PRODUCTS, make_sampler(MODELS), MACHINES, CATEGORIES)
        ),
        "equipment_list": gen.with_repeats(
            make_rows(
                80,
                PRODUCTS,
                MODELS,
                ["Legacy_Model_A", "M2", "m2", None],
                EDGE_CASE_TEXTS,
            )
        ),
        "inventory_export": add_row_ids(
            make_rows(200, EDGE_CASE_TEXTS, [5, 0, -2, 11], gen.attributes)
        ),
    }


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(declared_schema(table))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_input_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to Parquet, using an empty table for any not provided."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)
