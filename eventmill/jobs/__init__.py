"""Batch jobs that write data: bulk loads, migrations, repairs and scheduled refreshes."""
