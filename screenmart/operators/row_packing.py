"""Compact encoding of wide rows for operations that shuffle, sort or hash entire rows.

In these operations Spark uses eight bytes per field and pads every string, so a row of two dozen small values takes
about 300 bytes. Packing stores small numbers in a few 64-bit words and concatenates strings into one. The encoding is
lossless: packed rows are equal if and only if the original rows are equal, and unpacking restores every value.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

from screenmart.functions.names import escaped

_WORD_BITS = 64
_ID_BITS = 24
_NUMBER_BITS = 8
_FLAG_BITS = 2
# Added to each number when encoding, so that 0 can represent null and 1 can represent -1.
_OFFSET = 2
_SEPARATOR, _NULL_TEXT = "chr(31)", "chr(30)"


class RowPacking:
    """Packs a schema's boolean, int and plain string columns. Other types and the ``keep`` columns pass through.

    Packed ints range from -1 to 253, or to about 16 million for columns in ``ids``. Rows with an out-of-range int, or a
    string containing either reserved control character, also store their original values, so any row can be packed.
    """

    def __init__(
        self, schema: StructType, keep: Collection[str] = (), ids: Collection[str] = ()
    ) -> None:
        self._types = {escaped(field.name): field.dataType for field in schema}
        self._slots: dict[str, tuple[int, int, int]] = {}
        self._texts: list[str] = []
        self._kept: list[str] = []
        word = shift = 0
        for field in schema:
            name = escaped(field.name)
            if field.name in keep or field.dataType not in (
                BooleanType(),
                IntegerType(),
                StringType(),
            ):
                self._kept.append(name)
            elif field.dataType == StringType():
                self._texts.append(name)
            else:
                int_bits = _ID_BITS if field.name in ids else _NUMBER_BITS
                bits = _FLAG_BITS if field.dataType == BooleanType() else int_bits
                if shift + bits > _WORD_BITS:
                    word, shift = word + 1, 0
                self._slots[name] = word, shift, bits
                shift += bits

    def pack(self, df: DataFrame) -> DataFrame:
        """Pack each row, dropping columns that are not in the schema."""
        word_exprs: dict[int, list[str]] = {}
        for name, (word, shift, _) in self._slots.items():
            word_exprs.setdefault(word, []).append(
                f"shiftleft(coalesce(bigint({name}) + {_OFFSET}, 0), {shift})"
            )
        fields = [
            f"{' | '.join(exprs)} AS _word_{word}" for word, exprs in word_exprs.items()
        ]
        if fallback_conditions := self._misfits():
            original_cols = ", ".join([*self._slots, *self._texts])
            fields.append(
                f"if({' OR '.join(fallback_conditions)}, struct({original_cols}), NULL) AS _unpacked"
            )
        if self._texts:
            string_exprs = ", ".join(
                f"coalesce({name}, {_NULL_TEXT})" for name in self._texts
            )
            fields.append(f"concat_ws({_SEPARATOR}, {string_exprs}) AS _texts")
        # Codegen gives a generator its own method. Fused with the cleaning step, the code would be too large to compile.
        return df.selectExpr(
            f"inline(array(struct({', '.join([*fields, *self._kept])})))"
        )

    def unpack(self, packed_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Restore the original columns, followed by any ``extra_cols`` added after packing."""
        exprs = {}
        for name, (word, shift, bits) in self._slots.items():
            encoded = f"(shiftright(_word_{word}, {shift}) & {2**bits - 1})"
            exprs[name] = (
                f"cast(if({encoded} = 0, NULL, {encoded} - {_OFFSET}) AS {self._types[name].simpleString()})"
            )
        for position, name in enumerate(self._texts, start=1):
            string_expr = f"substring_index(substring_index(_texts, {_SEPARATOR}, {position}), {_SEPARATOR}, -1)"
            exprs[name] = f"nullif({string_expr}, {_NULL_TEXT})"
        if self._misfits():
            exprs = {
                name: f"if(_unpacked IS NULL, {expr}, _unpacked.{name})"
                for name, expr in exprs.items()
            }
        return packed_df.selectExpr(
            *[f"{exprs.get(name, name)} AS {name}" for name in self._types],
            *map(escaped, extra_cols),
        )

    def _misfits(self) -> list[str]:
        """Return SQL predicates for out-of-range ints and reserved characters. Any match requires the unpacked fallback."""
        conditions = []
        if widths := {
            name: bits
            for name, (_, _, bits) in self._slots.items()
            if self._types[name] == IntegerType()
        }:
            overflow = ", ".join(
                f"shiftright(bigint({name}) + {_OFFSET}, {bits})"
                for name, bits in widths.items()
            )
            conditions += [
                f"least(0, {', '.join(widths)}) <= -{_OFFSET}",
                f"greatest(0, {overflow}) > 0",
            ]
        if self._texts:
            concatenated = f"concat_ws('', {', '.join(self._texts)})"
            conditions += [
                f"contains({concatenated}, {reserved_char})"
                for reserved_char in (_SEPARATOR, _NULL_TEXT)
            ]
        return conditions
