"""Build a fuzzed copy of the sample tables with injected edge-case values and a hot key.

The corrupted values below are synthetic test data.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from duetally.sources.tables import SCHEMAS
from tests.support import write_inputs

EM_SPACE = chr(0x2003)
NO_BREAK = chr(0xA0)
TILDE = chr(0x303)

BLANKS = [None, "", " ", "\t", NO_BREAK + EM_SPACE, "nan", " None ", "NULL", "NaT"]
TEXTS = [
    *BLANKS,
    *[
        "-",
        "7",
        "a;b",
        'say "x"',
        "line\nbreak",
        "cr\rlf\r\n",
        "\\",
        "#1",
        "SA" + TILDE + "O",
    ],
    *[
        "123-45\n",
        "12/10/2024",
        "1,2",
        "ac1-2",
        "111.222.333-44",
        "11222333000144",
        "x@Y.example",
    ],
]
DATES = [
    *BLANKS,
    *[
        "1/2/2023",
        "31/02/2024",
        "29/02/2024",
        "2023-02-30",
        "2023-2-3",
        "02/08/2025",
        "03/08/2025",
    ],
    *[
        "2025-10-31T08:00",
        "01/01/1899",
        "31/12/2101",
        "05/11/0024",
        "1/1/2020\t10:00",
        "1/1/20",
    ],
    *[
        "26/11/2020",
        "25/11/2020",
        "2024-01-05 x\ny",
        EM_SPACE + "2022-01-01\n",
        "01/01/20201",
    ],
]
AMOUNTS = [
    *BLANKS,
    *[
        "0",
        "-0,00",
        "0,005",
        "-0.005",
        "0.001",
        "1.234",
        "1.234.567",
        "1,234.56",
        "1,2,3",
        "5-",
    ],
    *[
        "R$ -1.000,01",
        "1000",
        "10000,01",
        "50000,01",
        "1e3",
        "--1",
        "99999999999999999,00",
        ".",
    ],
]

PRESERVED_COLUMNS = {
    *[
        "row_id",
        "movimentacoes_id",
        "pasta_id",
        "received_at",
        "filial",
        "dataextracao",
    ],
    *["file_id", "line_no", "arquivo"],
}
HOT_KEYS = {
    "agency_titles": {"parcela": "4242-01"},
    "builder_ledger": {"numero_contrato": "4242", "parcela": "01"},
    "builder_drops": {"numero_contrato": "4242", "parcela": "01"},
    "realty_ledger": {"num_venda": "4242", "id_parcela": "01"},
    "notary_ledger": {"protocolo": "4242"},
}


def write_fuzzed_copy(data_dir: str, output_dir: Path) -> str:
    """Write the fuzzed tables and return their directory. Duplicate rows remain identical."""
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for name in tables.keys() - {"mail_files", "notary_mail", "realty_pages"}:
        tables[name] = [_fuzz_row(name, row) for row in tables[name]]
    return write_inputs(output_dir, **tables)


def _fuzz_row(table: str, row: dict) -> dict:
    rng = random.Random(repr(row))
    fuzzed_row = row | HOT_KEYS.get(table, {}) if rng.random() < 0.15 else dict(row)
    for column, data_type in SCHEMAS[table].columns.items():
        if column in PRESERVED_COLUMNS or data_type == "date" or rng.random() > 0.12:
            continue
        if data_type != "string":
            fuzzed_row[column] = None
        elif column == "line_text":
            index = rng.randrange(len(row[column]) + 1)
            fuzzed_row[column] = (
                row[column][:index] + rng.choice('";\t') + row[column][index:]
            )
        elif row[column] and rng.random() < 0.4:
            fuzzed_row[column] = EM_SPACE + row[column].lower() + "\t"
        else:
            fuzzed_row[column] = rng.choice(_edge_case_values(column))
    if table == "notary_ledger":
        fuzzed_row["protocolo"] = fuzzed_row["protocolo"] or ""
    return fuzzed_row


def _edge_case_values(column: str) -> list:
    if column.startswith(("venc", "dt", "data_")):
        return DATES
    if column.startswith(("valor", "vr", "custas", "recebido", "honorario")):
        return AMOUNTS
    return TEXTS
