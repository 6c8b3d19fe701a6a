"""Schemas of the landing file and of the three stored layers.

Column names are the data contract that consumers of the stored tables rely
on, so they stay exactly as the stored tables name them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
WIDE_MONEY = DecimalType(28, 2)
COORD = DecimalType(18, 3)

# The 23 landing fields in file order, bound by position.
LANDING_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("trans_date_trans_time", TimestampType()),
        StructField("cc_num", StringType()),
        StructField("merchant", StringType()),
        StructField("category", StringType()),
        StructField("amt", MONEY),
        StructField("first", StringType()),
        StructField("last", StringType()),
        StructField("gender", StringType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zip", StringType()),
        StructField("lat", COORD),
        StructField("long", COORD),
        StructField("city_pop", LongType()),
        StructField("job", StringType()),
        StructField("dob", DateType()),
        StructField("trans_num", StringType()),
        StructField("unix_time", StringType()),
        StructField("merch_lat", COORD),
        StructField("merch_long", COORD),
        StructField("is_fraud", IntegerType()),
    ]
)
LANDING_FIELDS = [f.name for f in LANDING_SCHEMA.fields]

# Columns that locate a landing line: the file it came from and its line number.
LINE_KEYS = ["landing_file", "line_no"]

RAW_SCHEMA = StructType(
    LANDING_SCHEMA.fields
    + [StructField("dt_carga", TimestampType()), StructField("anomes", IntegerType())]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

CURATED_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("trans_date_trans_time", TimestampType()),
        StructField("cc_num", StringType()),
        StructField("category", StringType()),
        StructField("amt", MONEY),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("gender", StringType()),
        StructField("dob", DateType()),
        StructField("dt_carga", TimestampType()),
        StructField("anomes", IntegerType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

SUMMARY_SCHEMA = StructType(
    [
        StructField("numero_cartao_credito_cliente", StringType()),
        StructField("nome_cliente", StringType()),
        StructField("sobrenome_cliente", StringType()),
        StructField("genero_pessoa", StringType()),
        StructField("idade_cliente", IntegerType()),
        StructField("soma_valor_transacoes", MONEY),
        StructField("qtd_transacoes", IntegerType()),
        StructField("dt_carga", TimestampType()),
        StructField("ano_mes_transacoes", IntegerType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# Curated column -> summary column for the grouping keys of the monthly summary.
SUMMARY_KEY_NAMES = {
    "cc_num": "numero_cartao_credito_cliente",
    "first_name": "nome_cliente",
    "last_name": "sobrenome_cliente",
    "gender": "genero_pessoa",
    "age": "idade_cliente",
    "anomes": "ano_mes_transacoes",
}
SUMMARY_KEYS = list(SUMMARY_KEY_NAMES.values())

# Partition column of each layer: the month a rerun replaces.
RAW_PARTITION = "anomes"
CURATED_PARTITION = "anomes"
SUMMARY_PARTITION = "ano_mes_transacoes"
