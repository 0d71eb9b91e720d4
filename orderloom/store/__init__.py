"""Store tables (customers, orders and deliveries), with validated writes and reports."""
