"""Jobs that modify the stored warehouse: builds, snapshots, repairs and deliveries."""
