FROM $property_snapshot
