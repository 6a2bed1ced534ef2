"""Writers that make reruns safe: each run replaces exactly the partitions it owns."""
