"""Jobs of the refresh: silver loads, histories, marts, reports and the whole refresh."""
