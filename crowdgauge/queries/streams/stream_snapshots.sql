-- However the runs are cut into batches, the history is the one that storing them at once gives.
${append_snapshots}
