"""Builders of small inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cfdiflow.sources.uploads import MEMBER_SCHEMA

RAW_DOC_DDL = ("upload_id bigint, member_name string, member_index int, batch_id string, "
               "received_at timestamp_ntz, file_name string, content binary")
UPLOAD_DDL = "upload_id bigint, batch_id string, file_name string, received_at timestamp_ntz, content binary"

T0 = dt.datetime(2019, 1, 1, 8, 0, 0)


def raw_docs(spark: SparkSession, docs: list[tuple[int, bytes]], batch: str = "B1") -> DataFrame:
    rows = [(uid, "", -1, batch, T0 + dt.timedelta(minutes=uid), f"f{uid}.xml", content) for uid, content in docs]
    return spark.createDataFrame(rows, RAW_DOC_DDL)


def uploads(spark: SparkSession, files: list[tuple[int, str, bytes]], batch: str = "B1") -> DataFrame:
    rows = [(uid, batch, name, T0 + dt.timedelta(minutes=uid), content) for uid, name, content in files]
    return spark.createDataFrame(rows, UPLOAD_DDL)


# An invoice made up for the tests: two lines, transfers at 16% and 8%, one
# 10% withholding and a stamp.
WORKED_EXAMPLE = """<?xml version="1.0" encoding="UTF-8"?>
<cfdi:Comprobante xmlns:cfdi="http://www.sat.gob.mx/cfd/3"
    xmlns:tfd="http://www.sat.gob.mx/TimbreFiscalDigital"
    Version="3.3" Serie="A" Folio="101" Fecha="2018-03-05T10:15:00" Moneda="MXN"
    TipoDeComprobante="I" SubTotal="1500.00" Descuento="100.00" Total="1614.00">
  <cfdi:Emisor Rfc="AAA010101AAA" Nombre="Proveedor Uno"/>
  <cfdi:Receptor Rfc="BBB020202BBB" Nombre="Empresa Dos" UsoCFDI="G03"/>
  <cfdi:Conceptos>
    <cfdi:Concepto ClaveProdServ="01010101" NoIdentificacion="P1" ClaveUnidad="H87"
        Cantidad="10" ValorUnitario="100.00" Importe="1000.00" Descuento="100.00"
        Descripcion="Tornillo">
      <cfdi:Impuestos><cfdi:Traslados>
        <cfdi:Traslado Impuesto="002" TasaOCuota="0.160000" Importe="144.00"/>
      </cfdi:Traslados></cfdi:Impuestos>
    </cfdi:Concepto>
    <cfdi:Concepto ClaveProdServ="01010101" NoIdentificacion="P2" ClaveUnidad="E48"
        Cantidad="2" ValorUnitario="250.00" Importe="500.00" Descripcion="Servicio">
      <cfdi:Impuestos>
        <cfdi:Traslados>
          <cfdi:Traslado Impuesto="002" TasaOCuota="0.160000" Importe="80.00"/>
          <cfdi:Traslado Impuesto="003" TasaOCuota="0.080000" Importe="40.00"/>
        </cfdi:Traslados>
        <cfdi:Retenciones>
          <cfdi:Retencion Impuesto="001" TasaOCuota="0.100000" Importe="50.00"/>
        </cfdi:Retenciones>
      </cfdi:Impuestos>
    </cfdi:Concepto>
  </cfdi:Conceptos>
  <cfdi:Impuestos TotalImpuestosTrasladados="264.00" TotalImpuestosRetenidos="50.00">
    <cfdi:Traslados>
      <cfdi:Traslado Impuesto="002" TasaOCuota="0.160000" Importe="224.00"/>
      <cfdi:Traslado Impuesto="003" TasaOCuota="0.080000" Importe="40.00"/>
    </cfdi:Traslados>
  </cfdi:Impuestos>
  <cfdi:Complemento>
    <tfd:TimbreFiscalDigital UUID="00000000-0000-4000-8000-000000000101"/>
  </cfdi:Complemento>
</cfdi:Comprobante>"""


def simple_invoice(uuid: str | None = "11111111-0000-4000-8000-000000000001", prefix: str = "cfdi",
                   issuer: str = "AAA010101AAA", receiver: str = "BBB020202BBB", kind: str = "I",
                   extra_root: str = "", complement: str | None = None, concepts: str | None = None,
                   fecha: str = "2018-03-05T10:15:00") -> str:
    """A small 3.3 invoice made up for the tests."""
    stamp = "" if uuid is None else f'<{prefix}:Complemento><tfd:TimbreFiscalDigital UUID="{uuid}"/></{prefix}:Complemento>'
    if complement is not None:
        stamp = complement
    lines = concepts if concepts is not None else (
        f'<{prefix}:Concepto NoIdentificacion="P1" Cantidad="1" ValorUnitario="10" Importe="10"/>')
    return (f'<{prefix}:Comprobante xmlns:{prefix}="http://www.sat.gob.mx/cfd/3" '
            f'xmlns:tfd="http://www.sat.gob.mx/TimbreFiscalDigital" Version="3.3" Folio="7" '
            f'Fecha="{fecha}" Moneda="MXN" TipoDeComprobante="{kind}" SubTotal="10" Total="10" {extra_root}>'
            f'<{prefix}:Emisor Rfc="{issuer}"/><{prefix}:Receptor Rfc="{receiver}"/>'
            f'<{prefix}:Conceptos>{lines}</{prefix}:Conceptos>{stamp}</{prefix}:Comprobante>')
