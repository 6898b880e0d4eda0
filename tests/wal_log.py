"""WAL message encoders and a sequential reference parser for verifying the Spark jobs."""

import io
import struct
from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

UNCHANGED_TOAST = object()
MOD_TYPES = {b"I": "insert", b"U": "update", b"D": "delete"}


def _start(tag: bytes, xid: int | None, relation_id: int) -> bytes:
    return tag + (b"" if xid is None else xid.to_bytes(4)) + relation_id.to_bytes(4)


def _encode_tuple(values) -> bytes:
    def encode_value(value) -> bytes:
        if isinstance(value, str):
            return b"t" + len(value.encode()).to_bytes(4) + value.encode()
        return b"n" if value is None else b"u"

    return len(values).to_bytes(2) + b"".join(map(encode_value, values))


def relation(relation_id, table, columns, schema="public", xid=None) -> bytes:
    """Encode a Relation message. ``columns`` maps names to type OIDs; ``id`` is the key column."""
    encoded_columns = b"".join(
        bytes([name == "id"]) + f"{name}\0".encode() + struct.pack(">Ii", type_id, -1)
        for name, type_id in columns.items()
    )
    encoded_names = f"{schema}\0{table}\0d".encode()
    return (
        _start(b"R", xid, relation_id)
        + encoded_names
        + len(columns).to_bytes(2)
        + encoded_columns
    )


def insert(relation_id, *values, xid=None) -> bytes:
    return _start(b"I", xid, relation_id) + b"N" + _encode_tuple(values)


def update(relation_id, *values, old=None, marker=b"O", xid=None) -> bytes:
    old_tuple = b"" if old is None else marker + _encode_tuple(old)
    return _start(b"U", xid, relation_id) + old_tuple + b"N" + _encode_tuple(values)


def delete(relation_id, *values, xid=None) -> bytes:
    return _start(b"D", xid, relation_id) + b"K" + _encode_tuple(values)


def begin(xid) -> bytes:
    return b"B" + struct.pack(">QQI", 0, 10**6 * xid, xid)


def commit() -> bytes:
    return b"C" + bytes(25)


def segment(xid, *messages) -> list[bytes]:
    return [b"S" + struct.pack(">IB", xid, 0), *messages, b"E"]


def stream_commit(xid) -> bytes:
    return b"c" + struct.pack(">IBQQQ", xid, 0, 0, 0, 10**6 * xid)


def stream_abort(xid, aborted_xid) -> bytes:
    return b"A" + struct.pack(">II", xid, aborted_xid)


class MalformedMessageError(Exception):
    """Raised when a message is truncated or contains an invalid marker byte."""


class _FieldReader(io.BytesIO):
    def take(self, size: int) -> bytes:
        if len(data := self.read(size)) < size:
            raise MalformedMessageError
        return data

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def time(self) -> datetime:
        return datetime(2000, 1, 1, tzinfo=UTC) + timedelta(microseconds=self.number(8))

    def string(self) -> str:
        return b"".join(iter(lambda: self.take(1), b"\0")).decode()

    def marker(self, allowed: bytes) -> bytes:
        if (marker := self.take(1)) not in allowed:
            raise MalformedMessageError
        return marker

    def values(self) -> list:
        markers = (self.marker(b"nut") for _ in range(self.number(2)))
        return [
            (
                self.take(self.number(4)).decode()
                if m == b"t"
                else None if m == b"n" else UNCHANGED_TOAST
            )
            for m in markers
        ]


def _map_values_by_column(columns, values):
    column_values = zip(columns, values, strict=True)
    return {
        name: value
        for (name, _), value in column_values
        if value is not UNCHANGED_TOAST
    }


@dataclass
class Change:
    lsn: int
    mod_type: str
    values: list
    old_values: list
    definition: tuple | None
    segment_xid: int | None
    xid: int | None
    begin_lsn: int | None


@dataclass
class ReadLog:
    """The result of parsing WAL messages in a single pass, in ``lsn`` order."""

    changes: list[Change] = field(default_factory=list)
    rejected: list[tuple] = field(default_factory=list)
    versions: dict[int, list] = field(default_factory=dict)
    begins: dict[int, tuple] = field(default_factory=dict)
    starts: dict[int, int] = field(default_factory=dict)
    commits: dict[int, list] = field(default_factory=dict)
    aborted: set[int] = field(default_factory=set)
    segment_xid: int | None = None

    @classmethod
    def of(cls, messages):
        log = cls()
        for (lsn, payload), deliveries in sorted(Counter(messages).items()):
            try:
                reason = log._read(lsn, payload[:1], _FieldReader(payload[1:]))
            except MalformedMessageError:
                reason = "malformed" if payload[:1] in MOD_TYPES else None
            if reason:
                log.rejected.append((lsn, reason, len(payload), deliveries))
        return log

    def _read(self, lsn, tag, reader):
        if not tag or tag not in b"BCRIUDSEcATYOM":
            return "unknown_type"
        xid = (
            reader.number(4)
            if self.segment_xid is not None and tag in b"RIUD"
            else None
        )
        if tag == b"B":
            _ = reader.take(8)
            commit_time = reader.time()
            top_level_xid = reader.number(4)
            self.begins[lsn] = (top_level_xid, commit_time)
        elif tag == b"S":
            self.segment_xid, _ = reader.number(4), reader.take(1)
            self.starts.setdefault(self.segment_xid, lsn)
        elif tag == b"E":
            self.segment_xid = None
        elif tag == b"c":
            top_level_xid = reader.number(4)
            _ = reader.take(17)
            commit_time = reader.time()
            self.commits.setdefault(top_level_xid, []).append((lsn, commit_time))
        elif tag == b"A":
            self.aborted.add([reader.number(4), reader.number(4)][1])
        elif tag == b"R":
            self._read_definition(lsn, reader)
        elif tag in MOD_TYPES:
            return self._read_change(lsn, tag, xid, reader)
        return None

    def _read_definition(self, lsn, reader):
        relation_id = reader.number(4)
        schema = reader.string()
        table = reader.string()
        reader.take(1)
        columns = [
            (reader.take(1), reader.string(), reader.number(4), reader.take(4))[1:3]
            for _ in range(reader.number(2))
        ]
        versions = self.versions.setdefault(relation_id, [])
        if not versions or versions[-1][1] != (schema, table, columns):
            versions.append((lsn, (schema, table, columns)))

    def _read_change(self, lsn, tag, xid, reader):
        _, definition = self.versions.get(reader.number(4), [(None, None)])[-1]
        first_marker = reader.marker({b"I": b"N", b"U": b"KON", b"D": b"KO"}[tag])
        values = reader.values()
        old_values = []
        if tag == b"U" and first_marker != b"N":
            old_values, _, values = values, reader.marker(b"N"), reader.values()
        if first_marker == b"K":
            old_values = [
                UNCHANGED_TOAST if value is None else value for value in old_values
            ]
        begin_lsn = next(reversed(self.begins), None)
        self.changes.append(
            Change(
                lsn,
                MOD_TYPES[tag],
                values,
                old_values,
                definition,
                self.segment_xid,
                xid,
                begin_lsn,
            )
        )
        if definition is None:
            return "unknown_relation"
        return "column_count" if len(definition[2]) != len(values) else None

    def committed(self):
        rejected_lsns = {row[0] for row in self.rejected}
        for change in self.changes:
            commits = self.commits.get(change.segment_xid, [])
            is_committed = change.xid not in self.aborted and any(
                lsn > change.lsn for lsn, _ in commits
            )
            if change.lsn not in rejected_lsns and (
                change.segment_xid is None or is_committed
            ):
                yield change

    def cells(self):
        """Yield (lsn, column_no, schema, table, mod_type, column, text, type_id) tuples."""
        for change in self.committed():
            schema, table, columns = change.definition
            column_values = zip(columns, change.values, strict=True)
            for column_no, ((name, type_id), text) in enumerate(column_values, 1):
                if text is not UNCHANGED_TOAST:
                    yield change.lsn, column_no, schema, table, change.mod_type, name, text, type_id

    def field_changes(self):
        for change in self.committed():
            schema, table, columns = change.definition
            if len(change.old_values) == len(columns):
                old = _map_values_by_column(columns, change.old_values)
                new = _map_values_by_column(columns, change.values)
                for name in old.keys() & new.keys():
                    if old[name] != new[name]:
                        yield change.lsn, name, schema, table, new.get("id"), old[
                            name
                        ], new[name]

    def replica(self):
        rows = {}
        for change in self.committed():
            schema, table, columns = change.definition
            values_by_column = _map_values_by_column(columns, change.values)
            if values_by_column.get("id") is None:
                continue
            row = rows.setdefault((schema, table, values_by_column["id"]), {})
            if change.mod_type == "delete":
                row.clear()
            else:
                row.update(
                    {
                        name: (text, change.lsn)
                        for name, text in values_by_column.items()
                    }
                )
        return [
            (*key, name, *cell)
            for key, row in rows.items()
            for name, cell in row.items()
        ]

    def relation_versions(self):
        for relation_id, versions in self.versions.items():
            end_lsns = [*(lsn for lsn, _ in versions[1:]), None]
            for (lsn, (schema, table, columns)), end_lsn in zip(
                versions, end_lsns, strict=True
            ):
                for column_no, column in enumerate(columns, 1):
                    yield relation_id, lsn, column_no, end_lsn, schema, table, *column

    def transactions(self):
        non_streamed_counts = Counter(
            c.begin_lsn for c in self.changes if c.segment_xid is None
        )
        for lsn, (xid, commit_time) in self.begins.items():
            yield lsn, xid, False, "committed", commit_time, non_streamed_counts[lsn], 0
        for xid, lsn in self.starts.items():
            txn_changes = [
                change for change in self.changes if change.segment_xid == xid
            ]
            if xid in self.commits:
                num_committed = sum(
                    change.xid not in self.aborted for change in txn_changes
                )
                yield lsn, xid, True, "committed", self.commits[xid][0][
                    1
                ], num_committed, len(txn_changes) - num_committed
            else:
                outcome = "aborted" if xid in self.aborted else "open"
                yield lsn, xid, True, outcome, None, 0, len(txn_changes)
