"""End-to-end jobs: staging, file loads, the item rule pack and its runner, and every runnable job."""
