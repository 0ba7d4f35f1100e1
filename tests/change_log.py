"""A small replicated test table and builders for its CDC messages."""

from tidebook.replication.replicas import Replica

THINGS_REPLICA = Replica(
    "things", key={"id": "bigint"}, snapshot_columns={"name": "string"}
)
BIGINT, TEXT = 20, 25


def relation_message(lsn, /, name="things", key=(), **types):
    columns = [
        {
            "name": column,
            "type_id": type_id,
            "atttypmod": 655366,
            "part_of_pkey": int(column in key),
        }
        for column, type_id in (types or {"id": BIGINT, "name": TEXT}).items()
    ]
    return {
        "lsn": lsn,
        "xid": 0,
        "op": "R",
        "relation_id": name,
        "relation_name": name,
        "columns": columns,
    }


def change(lsn, xid, op, *values, table="things"):
    tuple_data = [
        {
            "col_data_category": {None: "n", ...: "u"}.get(value, "t"),
            "col_data": str(value),
        }
        for value in values
    ]
    return {"lsn": lsn, "xid": xid, "op": op, "relation_id": table, "tuple": tuple_data}


def commit(lsn, xid):
    return {"lsn": lsn, "xid": xid, "op": "C", "commit_ts": "2025-05-01T00:00:00Z"}
