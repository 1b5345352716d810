"""Entity resolution and graph analysis of transfers between candidates."""
