"""Small edge-case tables with nulls, ties, duplicates, extreme values and skewed keys.

All data is synthetic, including the names and the deliberately corrupted lines.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import money, make_sales_line

LONG_MAX = 2**63 - 1

CUSTOMER_IDS = [1] * 8 + [2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 0, -7, LONG_MAX, None, None]
PRODUCT_IDS = [10] * 4 + [11, 12, 13, 14, 15, 16, -999_999_999, 10**10, None]
AMOUNTS = [
    *(
        "0.00",
        "0.01",
        "0.02",
        "-0.01",
        "-0.02",
        "-15.00",
        "1000.00",
        "1999.99",
        "2000.00",
    ),
    *(
        "999999.99",
        "1000000.00",
        "-99999.99",
        "-100000.00",
        "99999999.99",
        "-99999999.99",
    ),
    *["19.90", "19.90", "35.35", "398.00", None] * 3,
]
DAYS_OF_2023 = [
    date.fromisoformat(f"2023-{day}")
    for day in "02-28 03-01 06-01 06-30 07-01 07-31 08-01 09-24 10-01 11-19 11-26 12-01".split()
]
OUTLIER_DAYS = [
    date.min,
    date(1582, 10, 10),
    date(2000, 2, 29),
    date(2024, 1, 1),
    date(9999, 12, 1),
]
DAYS = DAYS_OF_2023 * 3 + OUTLIER_DAYS + [None, None]
DELAYS = [
    timedelta(days=days, microseconds=micros)
    for days in (0, 3, 7, 62)
    for micros in (-1, 0, 1)
]
NAMES = [
    *(
        "Ana Lima",
        "ana lima",
        "Ana  Lima ",
        "Ana Lim",
        "José",
        "José",
        "Não Identificado",
    ),
    *("", " ", None, None, "null", "\\N", "#1", "Ａ", "\U0001f600", "x" * 3000),
    *(
        'Zé "Grande"',
        "Lima, Ana",
        "a\\",
        '\\"',
        "a\tb",
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        '""',
    ),
]
BIRTH_DATES = [
    *(
        "1980-05-17",
        "1980-05-17",
        "1998-03-01",
        "1988-02-29",
        "1912-06-30",
        "1900-01-01",
    ),
    *(
        "2105-01-01",
        "17/05/1980",
        "31/02/1980",
        "1980-02-30",
        "0000-01-01",
        " 1980-05-17",
    ),
    *("1980-5-17", "1980-05-17\n", "", None),
]
BAD_FIELDS = [
    *(
        "     ",
        "   12",
        "12   ",
        " 1 2 ",
        "+0012",
        "-0012",
        "-0000",
        "  -  ",
        "1E3  ",
        "12.50",
    ),
    *("12,50", "abcde", "\t0012", "ç0012", "١٢٣٤٥", "\U0001f6000012", "12-  ", "0x012"),
]
BAD_DATES = [
    "20230231",
    "20231301",
    "00000101",
    "19000229",
    "20230100",
    "2023-3-1",
    " 2023031",
]
REGISTER_CSV_LINES = [
    *(
        "cliente_id,nome,data_nascimento",
        "1,Balcão,1900-01-01",
        "2,Ana,",
        '002,"Ana",x',
        "+3,,",
    ),
    *(
        '4,"",1980-05-17',
        '5,"Lima, Ana",',
        '"6","Zé ""Grande""",""',
        "7, Ana ,",
        "8,a\\,b",
    ),
    *("cliente_id,nome,data_nascimento", "9", "10,Bia", "10,Bia,,", "11,Caio,1,2,3"),
    *("", "  ", ",,", ",", "\t"),
    *(
        " 12,Duda,",
        "13 ,Edu,",
        "1.0,Fê,",
        "2147483647,Gil,",
        "2147483648,Hugo,",
        "-12,Ivo,",
        '""',
    ),
    *(
        "#14,Jô,",
        '12,"a\\",b',
        "0,null,\\N",
        "-0,Não Identificado,",
        '5,"""",',
        '9," ",',
        "١,Lia,",
    ),
    "15,Max,1980-05-17" + "," * 30_000,
    "0" * 40 + "7," + "N" * 5000 + ",",
]


def generate_edge_case_tables(seed=0):
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "vendas": _generate_sales(rng),
        "vendas_ajustes": _generate_adjustments(rng),
        "vendas_txt": _generate_sales_lines(rng),
        "clientes": _generate_register(rng),
        "clientes_alteracoes": _generate_customer_changes(rng),
        "clientes_csv": _shuffle_rows(
            rng, list(enumerate(REGISTER_CSV_LINES, start=-3))
        ),
    }


def _shuffle_rows(rng, rows):
    return rng.sample(rows, len(rows))


def _add_duplicates(rng, rows):
    return _shuffle_rows(rng, rows + rng.choices(rows, k=len(rows) // 8))


def _random_timestamp(rng, day=None):
    day = day if day in DAYS_OF_2023 else rng.choice(DAYS_OF_2023)
    return datetime(day.year, day.month, day.day) + rng.choice(DELAYS)


def _random_sale_id(rng):
    if rng.random() < 0.1:
        return rng.choice([7, 7, 7, 0, -1, LONG_MAX, -LONG_MAX - 1])
    return rng.randrange(400)


def _generate_sales(rng):
    rows = [(None, None, None, None, None, _random_timestamp(rng))] * 2
    for _ in range(700):
        sale_id = _random_sale_id(rng) if rng.random() < 0.95 else None
        customer_id, product_id, amount, day = map(
            rng.choice, (CUSTOMER_IDS, PRODUCT_IDS, AMOUNTS, DAYS)
        )
        rows.append(
            (
                sale_id,
                customer_id,
                product_id,
                money(amount),
                day,
                _random_timestamp(rng, day),
            )
        )
    revised = [(*row[:3], money(rng.choice(AMOUNTS)), *row[4:]) for row in rows[::20]]
    return _add_duplicates(rng, rows + revised)


def _generate_adjustments(rng):
    rows = []
    for adjustment_id in range(200):
        operation, amount, day = map(rng.choice, ("UUUDd", AMOUNTS, DAYS + [None] * 20))
        timestamps = _random_timestamp(rng, DAYS_OF_2023[0]), _random_timestamp(rng)
        rows.append(
            (
                adjustment_id,
                _random_sale_id(rng),
                operation,
                money(amount),
                day,
                *timestamps,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_register(rng):
    ids = [1, 1, 2, 3, 4, 5, 6, 7, -7, LONG_MAX, None, 20, 21, 22]
    rows = [(rng.choice(ids), name, rng.choice(BIRTH_DATES)) for name in NAMES]
    rows += [
        (30 + index, "Ana Lima", birth_date)
        for index, birth_date in enumerate(BIRTH_DATES)
    ]
    return _add_duplicates(rng, rows + [(None, None, None), (None, "", "")])


def _generate_customer_changes(rng):
    rows = []
    for change_id in range(150):
        customer_id = rng.choice([cid for cid in CUSTOMER_IDS if cid is not None])
        operation, name, birth_date = map(
            rng.choice, ("IUUUDd", NAMES + NAMES[:2] * 10, BIRTH_DATES)
        )
        rows.append(
            (
                change_id,
                customer_id,
                operation,
                name,
                birth_date,
                _random_timestamp(rng),
                _random_timestamp(rng),
            )
        )
    return _add_duplicates(rng, rows)


def _random_sales_line(rng):
    sale_id = rng.choice([0, 49_999, 50_000, 99_990]) + rng.randrange(10)
    day = rng.choice(DAYS_OF_2023 + OUTLIER_DAYS)
    cents = rng.choice([0, 1, 2, 1990, 99_999_999])
    customer_id = rng.choice([1, 1, *range(14)])
    product_id = rng.randrange(10, 14)
    return make_sales_line(sale_id, customer_id, product_id, cents, day)


def _generate_corrupted_lines(rng):
    lines = ["", " " * 31, _random_sales_line(rng) + " ", _random_sales_line(rng) * 100]
    lines += [_random_sales_line(rng)[:length] for length in (3, 5, 12, 19, 23, 30)]
    lines += [_random_sales_line(rng)[:23] + day for day in BAD_DATES]
    for start in (0, 5, 10, 15, 18, 23):
        for field in BAD_FIELDS:
            line = _random_sales_line(rng)
            lines.append(line[:start] + field + line[start + 5 :])
    return _shuffle_rows(rng, lines)


def _generate_sales_lines(rng):
    valid_lines = [_random_sales_line(rng) for _ in range(120)]
    files = {
        "good": valid_lines + valid_lines[:5],
        "corrupted": _generate_corrupted_lines(rng),
        "tenth bad": valid_lines[10:19] + [""],
        "Tenth bad": valid_lines[10:19] + [""],
        "ninth bad": valid_lines[10:18] + [""],
        "reordered": [""] + valid_lines[10:19],
        "cut": valid_lines[:40],
        "cut again": valid_lines[:40],
        "cut early": valid_lines[:1],
        "doubled": [valid_lines[0]] * 2,
        "other doubled": [valid_lines[1]] * 2,
    }
    line_numbers = iter(
        sorted(_generate_line_numbers(rng, sum(map(len, files.values()))))
    )
    rows = []
    for file_name, lines in files.items():
        sender_id = rng.choice([1, 1, 2, -3])
        received_at = rng.choice([datetime(2023, 6, 1), datetime(2023, 12, 1)])
        for line in lines:
            rows.append(
                (
                    next(line_numbers),
                    sender_id,
                    file_name,
                    received_at + rng.choice(DELAYS[1:]),
                    line,
                )
            )
    return _shuffle_rows(rng, rows)


def _generate_line_numbers(rng, count):
    """Generate distinct line numbers with both small and large gaps between them."""
    line_numbers = {-LONG_MAX - 1, LONG_MAX}
    while len(line_numbers) < count:
        bound = 2 ** rng.choice([6, 18, 42, 62])
        line_numbers.add(rng.randrange(-bound, bound))
    return line_numbers
