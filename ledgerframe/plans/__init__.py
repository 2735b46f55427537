"""End-to-end plans: loading drops into typed tables, reruns and exports."""
