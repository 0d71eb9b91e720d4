"""Reference implementations of the write jobs that apply calls sequentially to in-memory dictionaries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal


def deduplicate_and_sort_calls(calls: Iterable[dict]) -> list[dict]:
    return sorted(
        {call["seq"]: call for call in calls}.values(), key=lambda call: call["seq"]
    )


@dataclass
class ReferenceStore:
    """In-memory store. ``rows`` maps 'customer', 'order' and 'delivery' to that table's rows, keyed by id."""

    rows: dict[str, dict[int, dict]]
    unique_by: Sequence[str] = ()
    answers: list[tuple] = field(default_factory=list)
    added: dict[int, tuple[str, int]] = field(default_factory=dict)

    def apply(self, calls: Iterable[dict]) -> None:
        existing_ids = {entity: set(rows) for entity, rows in self.rows.items()}
        parent_entities = {
            "add_order": "customer",
            "add_delivery": "order",
            "update_delivery_status": "delivery",
        }
        for call in deduplicate_and_sort_calls(calls):
            op, row_id, parent_id = call["op"], None, None
            if op == "add_customer":
                row_id = None if self._clashes(call) else self._add("customer", call)
            elif op not in parent_entities:
                continue
            elif (
                parent := self._parent(call, parent_entities[op], existing_ids)
            ) is None:
                pass
            elif op == "update_delivery_status":
                self.rows["delivery"][parent]["status"], row_id = (
                    call.get("status"),
                    parent,
                )
            else:
                row_id = self._add(
                    op.removeprefix("add_"),
                    {**call, f"{parent_entities[op]}_id": parent},
                )
                parent_id = parent
            self.answers.append(
                (call["seq"], op, row_id is not None, row_id, parent_id)
            )

    def _clashes(self, call: dict) -> bool:
        key = [call.get(column) for column in self.unique_by]
        existing_keys = [
            [row.get(column) for column in self.unique_by]
            for row in self.rows["customer"].values()
        ]
        return bool(key) and None not in key and key in existing_keys

    def _parent(
        self, call: dict, entity: str, existing_ids: dict[str, set[int]]
    ) -> int | None:
        if call.get("parent_seq") is None:
            return (
                call.get(f"{entity}_id")
                if call.get(f"{entity}_id") in existing_ids[entity]
                else None
            )
        added_entity, row_id = self.added.get(call["parent_seq"], (None, None))
        return row_id if added_entity == entity else None

    def _add(self, entity: str, call: dict) -> int:
        row_id = max(self.rows[entity], default=0) + 1
        self.rows[entity][row_id] = {**call, "id": row_id}
        self.added[call["seq"]] = (entity, row_id)
        return row_id


@dataclass
class ReferenceWarehouse:
    """In-memory warehouse with SCD Type 2 dimensions.

    ``versions`` maps 'customer' and 'product' to that dimension's rows.
    ``returned`` maps a call's sequence number to the dimension version it returned.
    """

    versions: dict[str, list[dict]]
    facts: list[dict]
    outcomes: dict[int, str] = field(default_factory=dict)
    returned: dict[int, dict] = field(default_factory=dict)

    def apply(self, calls: Iterable[dict]) -> None:
        handlers = {
            "add_customer": lambda call: self._add("customer", call, "email", "city"),
            "add_product": lambda call: self._add("product", call, "category", "price"),
            "update_customer_city": lambda call: self._update("customer", call, "city"),
            "update_product_price": lambda call: self._update("product", call, "price"),
            "add_order": self._order,
        }
        for call in deduplicate_and_sort_calls(calls):
            self.outcomes[call["seq"]] = (
                handlers[call["op"]](call) if call["op"] in handlers else "unknown_op"
            )
            if (
                self.outcomes[call["seq"]] in ("applied", "unchanged")
                and call["op"] != "add_order"
            ):
                self.returned[call["seq"]] = self._live(call["op"].split("_")[1], call)

    def _live(self, dimension: str, call: dict) -> dict | None:
        key = f"{dimension}_id"
        current_rows = [
            row
            for row in self.versions[dimension]
            if row[key] == call.get(key) and row["is_current"]
        ]
        return max(current_rows, key=lambda row: row["id"], default=None)

    def _open(self, dimension: str, values: dict, call: dict) -> str:
        next_id = max((row["id"] for row in self.versions[dimension]), default=0) + 1
        validity = {
            "start_date": call["called_at"],
            "end_date": None,
            "is_current": True,
            "from_seq": call["seq"],
        }
        self.versions[dimension].append({**values, "id": next_id, **validity})
        return "applied"

    def _add(self, dimension: str, call: dict, *attributes: str) -> str:
        arguments = {
            name: call.get(name) for name in (f"{dimension}_id", "name", *attributes)
        }
        if self._live(dimension, call):
            return "exists"
        return (
            self._open(dimension, arguments, call)
            if _has_valid_arguments(call, *arguments)
            else "invalid"
        )

    def _update(self, dimension: str, call: dict, tracked_column: str) -> str:
        current_row = self._live(dimension, call)
        if current_row is None:
            return f"unknown_{dimension}"
        if current_row.get(tracked_column) == call.get(tracked_column):
            return "unchanged"
        if not _has_valid_arguments(call, f"{dimension}_id", tracked_column):
            return "invalid"
        current_row.update(end_date=call["called_at"], is_current=False)
        return self._open(
            dimension, {**current_row, tracked_column: call.get(tracked_column)}, call
        )

    def _order(self, call: dict) -> str:
        product = self._live("product", call)
        customer = self._live("customer", call)
        if product is None:
            return "unknown_product"
        if customer is None:
            return "unknown_customer"
        if not _has_valid_arguments(
            call, "order_id", "product_id", "customer_id", "amount"
        ):
            return "invalid"
        if any(fact["order_id"] == call["order_id"] for fact in self.facts):
            return "duplicate_order"
        timestamps = {
            "order_date": call.get("order_date") or call["called_at"],
            "loaded_at": call["called_at"],
        }
        self.facts.append(
            {
                **call,
                "product_dim_id": product["id"],
                "customer_dim_id": customer["id"],
                **timestamps,
            }
        )
        return "applied"


def _has_valid_arguments(call: dict, *argument_names: str) -> bool:
    def is_valid(name: str, value: str | Decimal | None) -> bool:
        if value is None:
            return name in ("email", "city", "category")
        if isinstance(value, Decimal):
            return abs(value) <= Decimal("99999999.99")
        return len(value) <= (20 if name.endswith("_id") else 100)

    return all(is_valid(name, call.get(name)) for name in argument_names)
