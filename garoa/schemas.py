"""Payload and reading schemas.

A schema is an ordered mapping of column name to Spark type. Reading columns keep the Portuguese
names that dashboards depend on; the README has a glossary.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

# A current-weather document, as returned by the API.
PAYLOAD_SCHEMA: Columns = {
    "coord": "struct<lon:double,lat:double>",
    "weather": "array<struct<id:int,main:string,description:string,icon:string>>",
    "base": "string",
    "main": (
        "struct<temp:double,feels_like:double,temp_min:double,temp_max:double,"
        "pressure:int,humidity:int,sea_level:int,grnd_level:int>"
    ),
    "visibility": "int",
    "wind": "struct<speed:double,deg:int,gust:double>",
    "clouds": "struct<all:int>",
    "dt": "bigint",
    "sys": "struct<type:int,id:bigint,country:string,sunrise:bigint,sunset:bigint>",
    "timezone": "int",
    "id": "bigint",
    "name": "string",
    "cod": "int",
}

# A flattened payload with its two derived labels, in the silver table's column order.
LABELLED_READING_SCHEMA: Columns = {
    "weather_id": "int",
    "weather_main": "string",
    "weather_description": "string",
    "coletado_em": "timestamp",
    "city_id": "bigint",
    "city_nome": "string",
    "temperatura": "double",
    "feels_like": "double",
    "temp_min": "double",
    "temp_max": "double",
    "pressure": "int",
    "humidity": "int",
    "pressao_nivel_mar": "int",
    "pressao_solo": "int",
    "visibilidade": "int",
    "vento_velocidade": "double",
    "vento_direcao": "int",
    "vento_rajada": "double",
    "nuvens_cobertura": "int",
    "condicao_nuvens": "string",
    "http_status": "int",
    "status_descricao": "string",
    "nascer_sol": "timestamp",
    "por_sol": "timestamp",
    "sys_type": "int",
    "sys_id": "bigint",
    "pais": "string",
    "fuso_horario": "int",
    "longitude": "double",
    "latitude": "double",
    "estacao_base": "string",
}

LABEL_COLUMNS = ("condicao_nuvens", "status_descricao")

READING_SCHEMA: Columns = {
    name: data_type
    for name, data_type in LABELLED_READING_SCHEMA.items()
    if name not in LABEL_COLUMNS
}


def quoted(name: str) -> str:
    """Quote a column name so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Columns) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
