"""DuckDB reference queries for the jobs that parse the notary's text files."""

from duetally.functions.values_sql import (
    blank,
    digits,
    collapse_whitespace,
    extract_subject_date,
)

_FIELD_NAMES = "Protocolo VrTitulo DtAnuencia Devedor Endereco Cidade Cep CpfCnpj Intimado Custas Credor"
_QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)"?'
_FIELD_EXPRESSIONS = ", ".join(
    f"if(motivo IS NULL, {collapse_whitespace(f'parts[{position}]')}, NULL) AS {name.lower()}"
    for position, name in enumerate(_FIELD_NAMES.split(), 1)
)

_PARSED_LINES = f"""
WITH headers AS (
    SELECT file_id, [strpos(line_text, n) FOR n IN {_FIELD_NAMES.split()}] || [length(line_text) + 1] AS p
    FROM notary_lines WHERE line_no = 1 AND line_text NOT LIKE '%;%' AND list_min(p) > 0
), split AS (
    SELECT *, CASE WHEN p IS NOT NULL THEN [line_text[p[i]:p[i + 1] - 1] FOR i IN range(1, 12)]
        ELSE [replace(regexp_extract(f, '^{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                || regexp_replace(f, '^{_QUOTED_FIELD_PATTERN}', '')
            FOR f IN regexp_extract_all(';' || line_text, ';((?:{_QUOTED_FIELD_PATTERN})?[^;]*)', 1)] END AS parts
    FROM notary_lines LEFT JOIN headers USING (file_id)
    WHERE NOT {blank("line_text")} AND NOT (line_no = 1 AND line_text LIKE '%Protocolo%')
)
SELECT file_id, line_no, subject,
    CASE WHEN len(parts) <> 11 THEN 'formato_nao_reconhecido'
        WHEN {blank("parts[1]")} THEN 'protocolo_vazio' END AS motivo,
    {_FIELD_EXPRESSIONS}
FROM split
"""

NOTARY_TEXT_PARSE = f"SELECT * EXCLUDE (subject) FROM ({_PARSED_LINES})"


def _recover_field_sql(column: str, pattern: str) -> str:
    return f"""* REPLACE (
        if({column} = '', regexp_extract(credor, '{pattern}'), {column}) AS {column},
        if({column} = '', regexp_replace(credor, '{pattern}', ''), credor) AS credor)"""


_FLAG_PATTERN = r"(?i)\b(true|false|verdadeiro|falso)\b"
_DOCUMENT_PATTERN = r"\d{3}\.\d{3}\.\d{3}-\d\d|\d\d\.\d{3}\.\d{3}/\d{4}-\d\d"
_FEE_PATTERN = r"R\$ *[0-9.,]+"

NOTARY_EXTRACT = rf"""
WITH parsed AS (SELECT * FROM ({_PARSED_LINES}) WHERE motivo IS NULL),
flagged AS (SELECT {_recover_field_sql("intimado", _FLAG_PATTERN)} FROM parsed),
identified AS (SELECT {_recover_field_sql("cpfcnpj", _DOCUMENT_PATTERN)} FROM flagged),
repaired AS (SELECT {_recover_field_sql("custas", _FEE_PATTERN)} FROM identified)
SELECT file_id, line_no, protocolo, vrtitulo,
    dtanuencia || CASE regexp_replace(dtanuencia, '\d', '9', 'g')
        WHEN '99/99/9999' THEN ' 00:00:00' WHEN '99/99/9999 99:99' THEN ':00' ELSE '' END
        AS dtanuencia,
    devedor, endereco, cidade,
    if(length({digits("cep")}) = 8, {digits("cep")}, cep) AS cep, cpfcnpj,
    CASE WHEN upper(intimado) IN ('TRUE', 'VERDADEIRO') THEN 'True'
        WHEN upper(intimado) IN ('FALSE', 'FALSO') THEN 'False' ELSE intimado END AS intimado,
    replace(replace(upper(custas), 'R$', ''), ' ', '') AS custas, {collapse_whitespace("credor")} AS credor,
    {extract_subject_date("subject")} AS dataextracao
FROM repaired WHERE dataextracao IS NOT NULL
"""
