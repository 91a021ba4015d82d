from reelmood.cli import main

main()
