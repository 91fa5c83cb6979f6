"""Column layout of network-flow captures and of the tables derived from them.

One field list drives every layer: the bronze names are the CSV header names,
silver names are derived from them by a rule, and the numeric and gold lists are
views of the same list.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 80 columns of a labelled flow capture, in file order, with the type each
# one takes in the typed (bronze) layer. Names are the CSV header names written
# by the flow meter, spelt exactly as in the files.
FLOW_FIELDS: list[tuple[str, str]] = [
    ("Dst Port", "int"),
    ("Protocol", "int"),
    ("Timestamp", "timestamp"),
    ("Flow Duration", "int"),
    ("Tot Fwd Pkts", "int"),
    ("Tot Bwd Pkts", "int"),
    ("TotLen Fwd Pkts", "double"),
    ("TotLen Bwd Pkts", "double"),
    ("Fwd Pkt Len Max", "int"),
    ("Fwd Pkt Len Min", "int"),
    ("Fwd Pkt Len Mean", "double"),
    ("Fwd Pkt Len Std", "double"),
    ("Bwd Pkt Len Max", "int"),
    ("Bwd Pkt Len Min", "int"),
    ("Bwd Pkt Len Mean", "double"),
    ("Bwd Pkt Len Std", "double"),
    ("Flow Byts/s", "double"),
    ("Flow Pkts/s", "double"),
    ("Flow IAT Mean", "double"),
    ("Flow IAT Std", "double"),
    ("Flow IAT Max", "double"),
    ("Flow IAT Min", "double"),
    ("Fwd IAT Tot", "double"),
    ("Fwd IAT Mean", "double"),
    ("Fwd IAT Std", "double"),
    ("Fwd IAT Max", "double"),
    ("Fwd IAT Min", "double"),
    ("Bwd IAT Tot", "double"),
    ("Bwd IAT Mean", "double"),
    ("Bwd IAT Std", "double"),
    ("Bwd IAT Max", "double"),
    ("Bwd IAT Min", "double"),
    ("Fwd PSH Flags", "int"),
    ("Bwd PSH Flags", "int"),
    ("Fwd URG Flags", "int"),
    ("Bwd URG Flags", "int"),
    ("Fwd Header Len", "int"),
    ("Bwd Header Len", "int"),
    ("Fwd Pkts/s", "double"),
    ("Bwd Pkts/s", "double"),
    ("Pkt Len Min", "int"),
    ("Pkt Len Max", "int"),
    ("Pkt Len Mean", "double"),
    ("Pkt Len Std", "double"),
    ("Pkt Len Var", "double"),
    ("FIN Flag Cnt", "int"),
    ("SYN Flag Cnt", "int"),
    ("RST Flag Cnt", "int"),
    ("PSH Flag Cnt", "int"),
    ("ACK Flag Cnt", "int"),
    ("URG Flag Cnt", "int"),
    ("CWE Flag Count", "int"),
    ("ECE Flag Cnt", "int"),
    ("Down/Up Ratio", "double"),
    ("Pkt Size Avg", "double"),
    ("Fwd Seg Size Avg", "double"),
    ("Bwd Seg Size Avg", "double"),
    ("Fwd Byts/b Avg", "double"),
    ("Fwd Pkts/b Avg", "double"),
    ("Fwd Blk Rate Avg", "double"),
    ("Bwd Byts/b Avg", "double"),
    ("Bwd Pkts/b Avg", "double"),
    ("Bwd Blk Rate Avg", "double"),
    ("Subflow Fwd Pkts", "int"),
    ("Subflow Fwd Byts", "int"),
    ("Subflow Bwd Pkts", "int"),
    ("Subflow Bwd Byts", "int"),
    ("Init Fwd Win Byts", "int"),
    ("Init Bwd Win Byts", "int"),
    ("Fwd Act Data Pkts", "int"),
    ("Fwd Seg Size Min", "int"),
    ("Active Mean", "double"),
    ("Active Std", "double"),
    ("Active Max", "double"),
    ("Active Min", "double"),
    ("Idle Mean", "double"),
    ("Idle Std", "double"),
    ("Idle Max", "double"),
    ("Idle Min", "double"),
    ("Label", "string"),
]

# The 22 model features, by their silver names, in the order the gold table keeps them.
GOLD_FEATURES: list[str] = [
    "Protocol",
    "Fwd_Pkt_Len_Max",
    "Fwd_Pkt_Len_Min",
    "Fwd_Pkt_Len_Mean",
    "Fwd_Pkt_Len_Std",
    "Bwd_Pkt_Len_Max",
    "Bwd_Pkt_Len_Min",
    "Bwd_Pkt_Len_Mean",
    "Flow_Pkts_s",
    "Fwd_Pkts_s",
    "Bwd_Pkts_s",
    "Pkt_Len_Min",
    "Pkt_Len_Max",
    "Pkt_Len_Mean",
    "Pkt_Len_Std",
    "PSH_Flag_Cnt",
    "Pkt_Size_Avg",
    "Fwd_Seg_Size_Avg",
    "Bwd_Seg_Size_Avg",
    "Init_Fwd_Win_Byts",
    "Init_Bwd_Win_Byts",
    "Fwd_Seg_Size_Min",
]

LABEL = "Label"
DAY = "date"
WEEK_DAY = "Week_Day"
CLASS = "Ataque"
TIMESTAMP = "Timestamp"
BENIGN = "Benign"
# Row key carried through every layer: the object a flow came from and its line.
KEY = ["object_key", "line_no"]

TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"

_SQL_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(),
              "timestamp": T.TimestampType(), "string": T.StringType()}


def silver_name(name: str) -> str:
    """Silver spelling of a bronze name: spaces and slashes become underscores."""
    return name.replace(" ", "_").replace("/", "_")


BRONZE_TYPES: dict[str, str] = dict(FLOW_FIELDS)
INPUT_COLUMNS: list[str] = [n for n, _ in FLOW_FIELDS]
NUMERIC_COLUMNS: list[str] = [n for n, t in FLOW_FIELDS if t in ("int", "double")]
INT_COLUMNS: list[str] = [n for n, t in FLOW_FIELDS if t == "int"]
DOUBLE_COLUMNS: list[str] = [n for n, t in FLOW_FIELDS if t == "double"]
SILVER_NUMERIC: list[str] = [silver_name(n) for n in NUMERIC_COLUMNS]
SILVER_TYPES: dict[str, str] = {silver_name(n): t for n, t in FLOW_FIELDS}
INCOMING_COLUMNS: list[str] = [n for n in INPUT_COLUMNS if n != LABEL]


def bronze_schema() -> T.StructType:
    """Typed flow schema: the 80 input columns and the capture day key."""
    fields = [T.StructField(n, _SQL_TYPES[t]) for n, t in FLOW_FIELDS]
    return T.StructType(fields + [T.StructField(DAY, T.StringType())])


def silver_schema() -> T.StructType:
    fields = [T.StructField(silver_name(n), _SQL_TYPES[t]) for n, t in FLOW_FIELDS]
    return T.StructType(fields + [T.StructField(WEEK_DAY, T.StringType())])
