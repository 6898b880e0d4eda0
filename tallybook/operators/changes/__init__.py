"""Change data capture (CDC): the binary replication log, decoded events and table replicas."""
